-- Files, tokens and new words by the date on which corpus files landed, and the words known since.
{visible_corpus}, landed AS (
  SELECT file_id, f.modified_at::DATE AS load_day FROM visible JOIN source_files f USING (file_id)
), tokens AS (
  SELECT load_day, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
  FROM corpus JOIN landed USING (file_id)
), firsts AS (
  SELECT word, min(load_day) AS load_day FROM tokens GROUP BY word
), loads AS (
  SELECT load_day, count(*)::BIGINT AS files,
         (SELECT count(*) FROM tokens t WHERE t.load_day = l.load_day)::BIGINT AS tokens,
         (SELECT count(*) FROM firsts w WHERE w.load_day = l.load_day)::BIGINT AS new_words
  FROM landed l GROUP BY load_day
)
SELECT *, (sum(new_words) OVER (ORDER BY load_day))::BIGINT AS table_words FROM loads
