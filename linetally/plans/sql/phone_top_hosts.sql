-- The three hosts with the most bytes of each phone.
WITH totals AS (
  SELECT phone, host, sum(coalesce(up_bytes, 0) + coalesce(down_bytes, 0))::BIGINT AS total_bytes
  FROM flow_records WHERE phone IS NOT NULL AND host IS NOT NULL
  GROUP BY phone, host
)
SELECT phone, (row_number() OVER (PARTITION BY phone ORDER BY total_bytes DESC, host))::INT AS rank,
       host, total_bytes
FROM totals
QUALIFY rank <= 3
