-- For each word and visible corpus file, the offsets of the lines that hold it.
{visible_corpus}
SELECT word, file_id, list(byte_offset ORDER BY byte_offset) AS offsets
FROM (SELECT DISTINCT file_id, byte_offset, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
      FROM corpus)
GROUP BY word, file_id
