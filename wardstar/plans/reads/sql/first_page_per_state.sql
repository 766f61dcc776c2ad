SELECT state,
    row_number() OVER (PARTITION BY state
        ORDER BY total_performance_score DESC NULLS LAST, ccn DESC)::INTEGER AS page_position,
    ccn, hospital_name, total_performance_score, ed_volume_category,
    count(*) OVER (PARTITION BY state) > 50 AS has_more
FROM {{hospital_mart}}
WHERE state IS NOT NULL
QUALIFY page_position <= 50
