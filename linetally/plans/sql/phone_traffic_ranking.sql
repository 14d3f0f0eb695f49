-- Phones by total traffic, highest first, with the running total.
WITH totals AS (
  SELECT phone, sum(b)::BIGINT AS total_bytes
  FROM (SELECT phone, up_bytes AS b FROM flow_records WHERE up_bytes IS NOT NULL
        UNION ALL
        SELECT phone, down_bytes AS b FROM flow_records WHERE down_bytes IS NOT NULL)
  GROUP BY phone
)
SELECT row_number() OVER w AS rank, phone, total_bytes,
       (sum(total_bytes) OVER (w ROWS UNBOUNDED PRECEDING))::BIGINT AS running_bytes
FROM totals
WINDOW w AS (ORDER BY total_bytes DESC, phone ASC NULLS LAST)
