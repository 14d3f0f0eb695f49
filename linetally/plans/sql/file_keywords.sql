-- The ten words of each visible corpus file with the highest count x ln(files / files holding it).
{visible_corpus}, counts AS (
  SELECT file_id, word, count(*)::BIGINT AS cnt
  FROM (SELECT file_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus)
  GROUP BY file_id, word
), weighed AS (
  SELECT file_id, word, cnt,
         round(cnt * ln((SELECT count(DISTINCT file_id) FROM counts)::DOUBLE
                        / count(*) OVER (PARTITION BY word)), 6) AS weight
  FROM counts
)
SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY weight DESC, word))::INT AS rank,
       word, cnt, weight
FROM weighed
QUALIFY rank <= 10
