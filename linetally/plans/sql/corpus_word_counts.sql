-- Word counts of the visible corpus files (one copy per line, no leading BOM).
{visible_corpus}
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus)
GROUP BY word
