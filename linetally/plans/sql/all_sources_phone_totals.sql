-- Per-phone totals over parsed records and well-formed log lines together.
{flowlog_parsed}
SELECT phone, sum(up_bytes)::BIGINT AS up_bytes, sum(down_bytes)::BIGINT AS down_bytes
FROM (SELECT phone, up_bytes, down_bytes FROM flow_records
      UNION ALL SELECT phone, up_bytes, down_bytes FROM parsed)
GROUP BY phone
