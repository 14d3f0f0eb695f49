-- Per-day (dt= in the path), per-phone totals of the well-formed visible traffic-log lines.
{flowlog_parsed}
SELECT CAST(regexp_extract(s.path, '/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS day,
       p.phone, sum(p.up_bytes)::BIGINT AS up_bytes, sum(p.down_bytes)::BIGINT AS down_bytes
FROM parsed p JOIN source_files s USING (file_id)
WHERE regexp_matches(s.path, '/dt=[0-9]{4}-[0-9]{2}-[0-9]{2}/')
GROUP BY 1, 2
