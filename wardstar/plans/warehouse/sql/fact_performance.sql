SELECT md5(facility_id) AS hospital_key, fiscal_year, total_performance_score,
    arg_max(tier_label, min_score) AS synthetic_tier_label,
    arg_max(adjustment_rate, min_score) AS synthetic_adjustment_rate,
    arg_max(adjustment_rate, min_score) * 10000000 AS estimated_dollar_impact_synthetic,
    NULL::DOUBLE AS payment_adjustment_factor
FROM hospital_scores
LEFT JOIN adjustment_tier_reference ON min_score <= total_performance_score
GROUP BY facility_id, fiscal_year, total_performance_score
