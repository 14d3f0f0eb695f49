-- Per-phone totals in ascending byte order of the phone.
SELECT phone, sum(up_bytes)::BIGINT AS up_bytes, sum(down_bytes)::BIGINT AS down_bytes
FROM flow_records GROUP BY phone ORDER BY phone NULLS FIRST
