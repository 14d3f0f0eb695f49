WITH visible AS (
  SELECT file_id, path FROM source_files
  WHERE dataset = 'corpus'
    AND NOT (starts_with(regexp_extract(path, '[^/]*$'), '.')
             OR starts_with(regexp_extract(path, '[^/]*$'), '_'))
), lines AS (
  SELECT DISTINCT file_id, byte_offset, line FROM text_lines
  WHERE file_id IN (SELECT file_id FROM visible)
), corpus AS (
  SELECT file_id, byte_offset,
         CASE WHEN byte_offset = 0 AND starts_with(line, chr(65279)) THEN substr(line, 2)
              ELSE line END AS line
  FROM lines
)
