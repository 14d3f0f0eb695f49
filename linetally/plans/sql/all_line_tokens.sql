-- One row per token of every stored corpus line.
SELECT file_id, byte_offset, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
FROM text_lines
