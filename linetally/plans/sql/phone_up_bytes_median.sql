-- Lower median (position ceil(n/2) of the sorted non-NULL values) of up_bytes per phone.
SELECT phone AS key,
       CASE WHEN count(up_bytes) = 0 THEN NULL
            ELSE list_sort(list(up_bytes) FILTER (WHERE up_bytes IS NOT NULL))[(count(up_bytes) + 1) // 2]
       END::BIGINT AS value
FROM flow_records GROUP BY phone
