WITH republished AS (SELECT * FROM {{latest_scores}} WHERE fiscal_year = 2026), reloaded AS (
    SELECT * FROM republished
    UNION ALL
    SELECT * FROM hospital_scores ANTI JOIN republished USING (fiscal_year)
)
SELECT fiscal_year, count(b.facility_id) AS rows_before, count(a.facility_id) AS rows_after,
    count(*) - count(b.facility_id) AS added, count(*) - count(a.facility_id) AS removed,
    avg(a.total_performance_score) AS mean_total_after
FROM hospital_scores b
FULL JOIN reloaded a USING (facility_id, fiscal_year)
GROUP BY 1
