-- Word counts of the visible traffic-log lines, taken as plain text.
WITH visible AS (
  SELECT file_id FROM source_files
  WHERE dataset = 'flowlog'
    AND NOT (starts_with(regexp_extract(path, '[^/]*$'), '.')
             OR starts_with(regexp_extract(path, '[^/]*$'), '_'))
), lines AS (
  SELECT DISTINCT file_id, byte_offset, line FROM flow_lines
  WHERE file_id IN (SELECT file_id FROM visible)
)
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest(regexp_extract_all(
        CASE WHEN byte_offset = 0 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END,
        '[^ \t\n\r\f]+')) AS word FROM lines)
GROUP BY word
