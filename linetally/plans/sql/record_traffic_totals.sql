-- Upload and download bytes per record_id over all parsed records.
SELECT record_id, sum(up_bytes)::BIGINT AS up_bytes, sum(down_bytes)::BIGINT AS down_bytes
FROM flow_records GROUP BY record_id
