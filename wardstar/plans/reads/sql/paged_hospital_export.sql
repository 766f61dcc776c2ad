WITH mart AS {{hospital_mart}}, numbered (sort_by, ccn, sort_value, i) AS (
    SELECT '-total_performance_score', ccn, total_performance_score,
        row_number() OVER (ORDER BY total_performance_score DESC NULLS LAST, ccn DESC) - 1
    FROM mart
    UNION ALL
    SELECT 'ed_boarding_time_minutes', ccn, ed_boarding_time_minutes,
        row_number() OVER (ORDER BY ed_boarding_time_minutes NULLS LAST, ccn) - 1
    FROM mart
)
SELECT sort_by, ccn, sort_value, i // 500 + 1 AS page_number, (i % 500 + 1)::INTEGER AS page_position,
    i // 500 < max(i) OVER () // 500 AS has_more
FROM numbered
