-- Token counts within each visible corpus file, with its path.
{visible_corpus}
SELECT t.file_id, v.path, t.word, count(*)::BIGINT AS cnt
FROM (SELECT file_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus) t
JOIN visible v USING (file_id)
GROUP BY t.file_id, v.path, t.word
