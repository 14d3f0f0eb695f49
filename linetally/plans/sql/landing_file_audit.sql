-- Rows, distinct lines, malformed lines and missing bytes of every visible file.
WITH stored AS (
  SELECT 'corpus' AS dataset, * FROM text_lines
  UNION ALL SELECT 'flowlog', * FROM flow_lines
  UNION ALL SELECT 'counts', * FROM count_lines
), fields AS (
  SELECT dataset, file_id, byte_offset, any_value(line) AS line, count(*) AS copies
  FROM stored GROUP BY dataset, file_id, byte_offset
), split AS (
  SELECT *, string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1)
                              ELSE line END, chr(9)) AS p
  FROM fields
), checked AS (
  SELECT dataset, file_id, byte_offset, copies, strlen(line) + 1 AS size,
         CASE dataset
           WHEN 'corpus' THEN true
           WHEN 'counts' THEN len(p) = 2 AND regexp_full_match(p[2], '[+-]?[0-9]+')
                AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
           ELSE len(p) = 5
                AND (p[4] = '' OR (regexp_full_match(p[4], '[+-]?[0-9]+') AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL))
                AND (p[5] = '' OR (regexp_full_match(p[5], '[+-]?[0-9]+') AND TRY_CAST(p[5] AS BIGINT) IS NOT NULL))
         END AS ok
  FROM split
)
SELECT f.file_id, f.path, f.dataset, coalesce(sum(copies), 0)::BIGINT AS rows_read,
       count(c.file_id)::BIGINT AS lines_read, (count(c.file_id) FILTER (NOT ok))::BIGINT AS bad_lines,
       coalesce(max(byte_offset + size) - sum(size), 0)::BIGINT AS missing_bytes
FROM source_files f LEFT JOIN checked c ON c.dataset = f.dataset AND c.file_id = f.file_id
WHERE NOT (starts_with(regexp_extract(f.path, '[^/]*$'), '.')
           OR starts_with(regexp_extract(f.path, '[^/]*$'), '_'))
GROUP BY f.file_id, f.path, f.dataset
