-- Upload plus download bytes per phone, one pair per known byte count.
SELECT phone, sum(b)::BIGINT AS total_bytes
FROM (SELECT phone, up_bytes AS b FROM flow_records WHERE up_bytes IS NOT NULL
      UNION ALL
      SELECT phone, down_bytes AS b FROM flow_records WHERE down_bytes IS NOT NULL)
GROUP BY phone
