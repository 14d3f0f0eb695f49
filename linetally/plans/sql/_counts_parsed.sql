WITH visible AS (
  SELECT file_id FROM source_files
  WHERE dataset = 'counts'
    AND NOT (starts_with(regexp_extract(path, '[^/]*$'), '.')
             OR starts_with(regexp_extract(path, '[^/]*$'), '_'))
), lines AS (
  SELECT DISTINCT file_id, byte_offset, line FROM count_lines
  WHERE file_id IN (SELECT file_id FROM visible)
), fields AS (
  SELECT file_id, byte_offset, line,
         string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1)
                           ELSE line END, chr(9)) AS p
  FROM lines
), checked AS (
  SELECT *, len(p) = 2 AND regexp_full_match(p[2], '[+-]?[0-9]+')
            AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL AS ok
  FROM fields
), parsed AS (
  SELECT file_id, byte_offset, p[1] AS word, TRY_CAST(p[2] AS BIGINT) AS cnt
  FROM checked WHERE ok
)
