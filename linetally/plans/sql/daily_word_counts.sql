-- Token counts per day folder (dt= in the path) of the visible corpus files.
{visible_corpus}
SELECT CAST(regexp_extract(v.path, '/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS day,
       t.word, count(*)::BIGINT AS cnt
FROM (SELECT file_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus) t
JOIN visible v USING (file_id)
WHERE regexp_matches(v.path, '/dt=[0-9]{4}-[0-9]{2}-[0-9]{2}/')
GROUP BY 1, 2
