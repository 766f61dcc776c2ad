WITH performance AS {{fact_performance}}
SELECT later.fiscal_year, earlier.synthetic_tier_label AS from_tier, later.synthetic_tier_label AS to_tier,
    count(*) AS hospitals,
    count(*) / sum(count(*)) OVER (PARTITION BY later.fiscal_year, earlier.synthetic_tier_label) AS share_of_from,
    avg(earlier.total_performance_score) AS mean_score_before,
    avg(later.total_performance_score) AS mean_score_after
FROM performance later
JOIN performance earlier ON earlier.hospital_key = later.hospital_key
    AND earlier.fiscal_year = later.fiscal_year - 1
GROUP BY 1, 2, 3
