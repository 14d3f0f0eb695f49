-- Upload and download bytes per host over all parsed records.
SELECT host, sum(up_bytes)::BIGINT AS up_bytes, sum(down_bytes)::BIGINT AS down_bytes
FROM flow_records GROUP BY host
