WITH visible AS (
  SELECT file_id FROM source_files
  WHERE dataset = 'flowlog'
    AND NOT (starts_with(regexp_extract(path, '[^/]*$'), '.')
             OR starts_with(regexp_extract(path, '[^/]*$'), '_'))
), lines AS (
  SELECT DISTINCT file_id, byte_offset, line FROM flow_lines
  WHERE file_id IN (SELECT file_id FROM visible)
), fields AS (
  SELECT file_id, byte_offset, line,
         string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1)
                           ELSE line END, chr(9)) AS p
  FROM lines
), checked AS (
  SELECT *, len(p) = 5
        AND (p[4] = '' OR (regexp_full_match(p[4], '[+-]?[0-9]+') AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL))
        AND (p[5] = '' OR (regexp_full_match(p[5], '[+-]?[0-9]+') AND TRY_CAST(p[5] AS BIGINT) IS NOT NULL))
        AS ok
  FROM fields
), parsed AS (
  SELECT file_id, byte_offset, nullif(p[1], '') AS record_id, nullif(p[2], '') AS phone,
         nullif(p[3], '') AS host, TRY_CAST(nullif(p[4], '') AS BIGINT) AS up_bytes,
         TRY_CAST(nullif(p[5], '') AS BIGINT) AS down_bytes
  FROM checked WHERE ok
)
