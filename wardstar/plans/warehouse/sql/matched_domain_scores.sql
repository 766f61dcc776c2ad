-- Every domain score with the dimension keys that it has.
WITH long_scores (ccn, fiscal_year, measure_id, domain, domain_score) AS (
    SELECT facility_id, fiscal_year, 'HVBP_CLINICAL', 'hvbp_clinical_outcomes', clinical_outcomes_score
    FROM hospital_scores
    UNION ALL
    SELECT facility_id, fiscal_year, 'HVBP_SAFETY', 'hvbp_safety', safety_score
    FROM hospital_scores
    UNION ALL
    SELECT facility_id, fiscal_year, 'HVBP_PERSON_COMMUNITY', 'hvbp_person_community', person_community_score
    FROM hospital_scores
    UNION ALL
    SELECT facility_id, fiscal_year, 'HVBP_EFFICIENCY', 'hvbp_efficiency', efficiency_score
    FROM hospital_scores
)
SELECT s.*, md5(s.ccn) AS hospital_key, m.measure_key, p.fiscal_period_key
FROM long_scores s
LEFT JOIN {{dim_measure}} m ON m.measure_id = s.measure_id
LEFT JOIN {{dim_fiscal_period}} p ON p.fiscal_year = s.fiscal_year AND p.domain = s.domain
