WITH tiers AS (
    SELECT fiscal_year, unnest([1, 2, 3, 4]) AS tier_number,
        unnest([0] || quantile_cont(total_performance_score, [0.25, 0.5, 0.75])) AS min_score
    FROM hospital_scores
    GROUP BY fiscal_year
), members AS (
    SELECT facility_id, fiscal_year, total_performance_score, max(tier_number) AS tier_number
    FROM hospital_scores
    JOIN tiers USING (fiscal_year)
    WHERE min_score <= total_performance_score
    GROUP BY ALL
)
SELECT fiscal_year, tier_number, min_score, count(facility_id) AS hospitals,
    avg(total_performance_score) AS mean_total_score
FROM tiers
LEFT JOIN members USING (fiscal_year, tier_number)
GROUP BY ALL
