WITH tiered AS (
    SELECT *, (SELECT arg_max(tier_label, min_score) FROM adjustment_tier_reference
        WHERE min_score <= total_performance_score) AS tier
    FROM {{accepted_score_lines}}
)
SELECT line_id, submitted_at, facility_id, fiscal_year,
    lag(total_performance_score) OVER sheet AS previous_score, total_performance_score AS new_score,
    lag(tier) OVER sheet AS previous_tier, tier AS new_tier
FROM tiered
WINDOW sheet AS (PARTITION BY facility_id, fiscal_year ORDER BY submitted_at, line_id)
QUALIFY row_number() OVER sheet > 1 AND previous_tier IS DISTINCT FROM new_tier
