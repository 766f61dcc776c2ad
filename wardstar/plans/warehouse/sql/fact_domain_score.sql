SELECT hospital_key, measure_key, fiscal_period_key, fiscal_year, domain, domain_score
FROM {{matched_domain_scores}}
WHERE measure_key IS NOT NULL AND fiscal_period_key IS NOT NULL
