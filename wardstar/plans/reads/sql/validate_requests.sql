SELECT request_id, CASE
    WHEN endpoint IS NULL OR endpoint NOT IN ('list', 'profile', 'peers') THEN 'unknown_endpoint'
    WHEN endpoint = 'peers' AND row_limit NOT BETWEEN 1 AND 50 THEN 'invalid_parameter'
    WHEN endpoint = 'list' AND (row_limit NOT BETWEEN 1 AND 500 OR length(state) <> 2
        OR NOT regexp_full_match(sort,
            '-?(ccn|hospital_name|state|total_performance_score|ed_boarding_time_minutes)'))
        THEN 'invalid_parameter'
    WHEN endpoint = 'list' AND page_cursor IS NOT NULL
        AND (page_cursor.last_ccn IS NULL OR page_cursor.sort_by IS DISTINCT FROM sort)
        THEN 'invalid_cursor'
    WHEN endpoint <> 'list' AND NOT EXISTS (SELECT 1 FROM {{dim_hospital}} h WHERE h.ccn = r.ccn)
        THEN 'not_found'
    ELSE 'ok' END AS request_status
FROM (SELECT *, coalesce(nullif(sort_by, ''), 'ccn') AS sort FROM read_requests) r
