SELECT hospital_key, fiscal_year,
    max(domain_score) FILTER (domain = 'hvbp_clinical_outcomes') AS clinical_outcomes_score,
    max(domain_score) FILTER (domain = 'hvbp_safety') AS safety_score,
    max(domain_score) FILTER (domain = 'hvbp_person_community') AS person_community_score,
    max(domain_score) FILTER (domain = 'hvbp_efficiency') AS efficiency_score,
    count(domain_score)::INTEGER AS domains_scored, total_performance_score,
    abs(coalesce(sum(domain_score), 0) - total_performance_score) <= 0.01 AS adds_up
FROM {{fact_domain_score}}
JOIN (
    SELECT md5(facility_id) AS hospital_key, fiscal_year, total_performance_score FROM hospital_scores
) USING (hospital_key, fiscal_year)
GROUP BY hospital_key, fiscal_year, total_performance_score
