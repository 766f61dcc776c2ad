WITH candidates (fact_name, ccn, hospital_key, measure_key, period_key) AS (
    SELECT 'fact_ed_measure', ccn, hospital_key, measure_key, period_key FROM {{matched_readings}}
    UNION ALL
    SELECT 'fact_domain_score', ccn, hospital_key, measure_key, fiscal_period_key FROM {{matched_domain_scores}}
)
SELECT fact_name, ccn,
    CASE WHEN hospital_key IS NULL THEN 'no_hospital' WHEN measure_key IS NULL THEN 'no_measure'
        WHEN period_key IS NULL THEN 'no_period' END AS reason,
    count(*) AS dropped_rows
FROM candidates
WHERE reason IS NOT NULL
GROUP BY ALL
