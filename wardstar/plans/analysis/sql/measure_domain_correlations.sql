WITH pairs AS (
    SELECT [ed_measure, score_name] AS pair_group, x, y
    FROM (FROM {{hospital_mart}} UNION ALL BY NAME SELECT NULL AS ccn)
    UNPIVOT INCLUDE NULLS (x FOR ed_measure IN (median_arrival_to_departure_minutes,
        median_time_excl_transfers_minutes, median_time_psych_minutes, ed_boarding_time_minutes,
        left_without_being_seen_pct, head_ct_timely_pct))
    UNPIVOT INCLUDE NULLS (y FOR score_name IN (total_performance_score, clinical_outcomes_score,
        safety_score, person_community_score, efficiency_score))
)
SELECT pair_group[1] AS ed_measure, pair_group[2] AS score_name, coalesce(n_pairs, 0) AS n_pairs,
    round(pearson_r, 6) AS pearson_r, round(rho, 6) AS spearman_rho
FROM (SELECT DISTINCT pair_group FROM pairs)
LEFT JOIN {{rank_correlations}} USING (pair_group)
