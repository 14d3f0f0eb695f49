-- Count of every token of the documents table's text.
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents)
GROUP BY word
