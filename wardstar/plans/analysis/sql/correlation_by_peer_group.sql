WITH pairs AS (
    SELECT unnest([['state', state], ['volume', ed_volume_category]]) AS pair_group,
        ed_boarding_time_minutes AS x, total_performance_score AS y
    FROM {{hospital_mart}}
)
SELECT pair_group[1] AS peer_group, pair_group[2] AS group_value, n_pairs,
    round(rho, 6) AS spearman_rho, round(p_value, 4) AS p_value
FROM {{rank_correlations}}
