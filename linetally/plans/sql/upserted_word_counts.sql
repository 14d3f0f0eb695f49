-- Merged earlier count outputs plus the word counts of the visible corpus files.
WITH visible_counts AS (
  SELECT file_id FROM source_files
  WHERE dataset = 'counts'
    AND NOT (starts_with(regexp_extract(path, '[^/]*$'), '.')
             OR starts_with(regexp_extract(path, '[^/]*$'), '_'))
), count_fields AS (
  SELECT string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1)
                           ELSE line END, chr(9)) AS p
  FROM (SELECT DISTINCT file_id, byte_offset, line FROM count_lines
        WHERE file_id IN (SELECT file_id FROM visible_counts))
), earlier AS (
  SELECT p[1] AS word, TRY_CAST(p[2] AS BIGINT) AS cnt FROM count_fields
  WHERE len(p) = 2 AND regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
), visible_corpus AS (
  SELECT file_id FROM source_files
  WHERE dataset = 'corpus'
    AND NOT (starts_with(regexp_extract(path, '[^/]*$'), '.')
             OR starts_with(regexp_extract(path, '[^/]*$'), '_'))
), corpus AS (
  SELECT CASE WHEN byte_offset = 0 AND starts_with(line, chr(65279)) THEN substr(line, 2)
              ELSE line END AS line
  FROM (SELECT DISTINCT file_id, byte_offset, line FROM text_lines
        WHERE file_id IN (SELECT file_id FROM visible_corpus))
), fresh AS (
  SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word, 1::BIGINT AS cnt FROM corpus
)
SELECT word, sum(cnt)::BIGINT AS cnt
FROM (SELECT word, cnt FROM earlier UNION ALL SELECT word, cnt FROM fresh)
GROUP BY word
