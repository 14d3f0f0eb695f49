-- Count of every token over every stored corpus line.
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word
