-- Per-phone totals of the well-formed visible traffic-log lines.
{flowlog_parsed}
SELECT phone, sum(up_bytes)::BIGINT AS up_bytes, sum(down_bytes)::BIGINT AS down_bytes
FROM parsed GROUP BY phone
