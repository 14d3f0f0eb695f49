-- Download bytes per host as (key, value).
SELECT host AS key, sum(down_bytes)::BIGINT AS value FROM flow_records GROUP BY host
