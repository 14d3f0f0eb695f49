-- UTF-8 bytes of each distinct token over all its occurrences.
SELECT word, sum(strlen(word))::BIGINT AS total_bytes
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word
