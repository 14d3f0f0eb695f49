-- Counts of words made of Unicode letters over the visible corpus files.
{visible_corpus}
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest(regexp_extract_all(line, '\p{L}+')) AS word FROM corpus)
GROUP BY word
