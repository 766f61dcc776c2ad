WITH edged AS (
    SELECT ccn, ed_boarding_time_minutes, total_performance_score,
        quantile_cont(ed_boarding_time_minutes, [0, 0.25, 0.5, 0.75, 1]) OVER () AS edges,
        CASE WHEN ed_boarding_time_minutes <= edges[2] THEN 1 WHEN ed_boarding_time_minutes <= edges[3] THEN 2
            WHEN ed_boarding_time_minutes <= edges[4] THEN 3 ELSE 4 END AS k
    FROM {{hospital_mart}}
    WHERE ed_boarding_time_minutes IS NOT NULL AND total_performance_score IS NOT NULL
)
SELECT ccn, ed_boarding_time_minutes, total_performance_score,
    ['Q1 (fastest)', 'Q2', 'Q3', 'Q4 (slowest)'][k] AS boarding_quartile,
    edges[k] AS lower_edge, edges[k + 1] AS upper_edge
FROM edged
