-- Longest run of successive log lines of a phone to one host; the earliest if tied.
{flowlog_parsed}
, ordered AS (
  SELECT phone, host, file_id, byte_offset,
         row_number() OVER lines_of_phone AS place,
         row_number() OVER (PARTITION BY phone, host ORDER BY day, file_id, byte_offset) AS visit
  FROM (SELECT p.*, TRY_CAST(nullif(regexp_extract(f.path, '/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '') AS DATE) AS day
        FROM parsed p JOIN source_files f USING (file_id) WHERE phone IS NOT NULL)
  WINDOW lines_of_phone AS (PARTITION BY phone ORDER BY day, file_id, byte_offset)
), runs AS (
  SELECT phone, host, count(*) AS run_lines, min(place) AS start
  FROM ordered WHERE host IS NOT NULL GROUP BY phone, host, place - visit
)
SELECT r.phone, r.host, r.run_lines, o.file_id, o.byte_offset
FROM runs r JOIN ordered o ON o.phone = r.phone AND o.place = r.start
QUALIFY row_number() OVER (PARTITION BY r.phone ORDER BY r.run_lines DESC, r.start) = 1
