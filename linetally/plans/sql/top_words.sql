-- The 100 most frequent tokens of the visible corpus, ties by word bytes.
{visible_corpus}
, counts AS (
  SELECT word, count(*)::BIGINT AS cnt
  FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus)
  GROUP BY word
)
SELECT (row_number() OVER (ORDER BY cnt DESC, word))::INTEGER AS rank, word, cnt
FROM counts ORDER BY cnt DESC, word LIMIT 100
