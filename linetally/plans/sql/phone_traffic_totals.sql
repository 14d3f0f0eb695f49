-- Upload and download bytes per phone over all parsed records.
SELECT phone, sum(up_bytes)::BIGINT AS up_bytes, sum(down_bytes)::BIGINT AS down_bytes
FROM flow_records GROUP BY phone
