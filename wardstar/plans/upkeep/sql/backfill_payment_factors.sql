SELECT f.* REPLACE (n.adjustment_factor AS payment_adjustment_factor)
FROM {{fact_performance}} f
LEFT JOIN payment_factors n ON n.fiscal_year = f.fiscal_year
    AND md5(repeat('0', 6 - length(trim(n.facility_id, ' '))) || nullif(trim(n.facility_id, ' '), ''))
        = f.hospital_key
QUALIFY row_number() OVER (
    PARTITION BY f.hospital_key, f.fiscal_year ORDER BY published_at DESC, notice_id DESC) = 1
