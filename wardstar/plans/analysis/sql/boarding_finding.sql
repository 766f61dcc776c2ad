WITH pairs AS (
    SELECT 'all' AS pair_group, ed_boarding_time_minutes AS x, total_performance_score AS y, boarding_quartile
    FROM {{boarding_quartiles}}
)
SELECT boarding_quartile, count(*) AS n_hospitals, avg(x) AS mean_boarding_minutes,
    avg(y) AS mean_total_performance_score, (SELECT count(*) FROM {{dim_hospital}}) AS n_in_mart,
    max(n_pairs) AS n_with_both, round(max(rho), 4) AS spearman_rho, round(max(p_value), 4) AS p_value
FROM pairs
JOIN {{rank_correlations}} USING (pair_group)
GROUP BY boarding_quartile
