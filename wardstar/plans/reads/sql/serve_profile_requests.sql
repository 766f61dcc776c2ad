SELECT request_id, m.ccn, hospital_name, city, m.state, zip_code, present_in_ed, present_in_hvbp,
    total_performance_score, m.synthetic_tier_label, estimated_dollar_impact_synthetic,
    payment_adjustment_factor, coalesce(v.measures, []) AS measures
FROM read_requests r
JOIN {{hospital_mart}} m ON m.ccn = r.ccn
LEFT JOIN (
    SELECT ccn, list(struct_pack(measure_id, measure_name, domain, direction, unit, reported_value, score_raw)
        ORDER BY fact_source, measure_id, end_date, start_date, fiscal_year) AS measures
    FROM {{hospital_measures}}
    GROUP BY ccn
) v ON v.ccn = r.ccn
WHERE endpoint = 'profile'
