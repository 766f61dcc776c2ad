SELECT ['year_state_tier', 'year_state', 'year_tier', 'year'][grouping(state, synthetic_tier_label) + 1]
        AS rollup_level,
    fiscal_year, state, synthetic_tier_label, count(*) AS hospitals,
    avg(total_performance_score) AS mean_total_score,
    round(sum(coalesce(estimated_dollar_impact_synthetic, 0)), 2) AS net_impact
FROM {{fact_performance}}
JOIN {{dim_hospital}} USING (hospital_key)
GROUP BY fiscal_year, CUBE (state, synthetic_tier_label)
