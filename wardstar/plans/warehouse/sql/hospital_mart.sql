SELECT h.hospital_key, h.ccn, hospital_name, address, city, state, zip_code, county,
    present_in_ed, present_in_hvbp, e.* EXCLUDE (ccn), p.fiscal_year, total_performance_score,
    d.* EXCLUDE (hospital_key), synthetic_tier_label, estimated_dollar_impact_synthetic,
    payment_adjustment_factor,
    percent_rank() OVER (PARTITION BY state ORDER BY ed_boarding_time_minutes NULLS LAST)
        AS boarding_time_percentile_in_state,
    percent_rank() OVER (PARTITION BY ed_volume_category ORDER BY ed_boarding_time_minutes NULLS LAST)
        AS boarding_time_percentile_in_volume_peer_group
FROM {{dim_hospital}} h
LEFT JOIN {{ed_summary}} e ON e.ccn = h.ccn
LEFT JOIN {{fact_performance}} p ON p.hospital_key = h.hospital_key AND p.fiscal_year = 2026
LEFT JOIN (
    SELECT hospital_key,
        max(domain_score) FILTER (domain = 'hvbp_clinical_outcomes') AS clinical_outcomes_score,
        max(domain_score) FILTER (domain = 'hvbp_safety') AS safety_score,
        max(domain_score) FILTER (domain = 'hvbp_person_community') AS person_community_score,
        max(domain_score) FILTER (domain = 'hvbp_efficiency') AS efficiency_score
    FROM {{fact_domain_score}}
    WHERE fiscal_year = 2026
    GROUP BY hospital_key
) d ON d.hospital_key = h.hospital_key
