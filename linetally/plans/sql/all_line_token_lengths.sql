-- (token, UTF-8 length) for every token occurrence of every stored line.
SELECT word AS key, strlen(word)::BIGINT AS value
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
