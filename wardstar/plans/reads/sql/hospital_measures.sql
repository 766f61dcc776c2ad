WITH printed AS (
    -- A cast gives the shortest digits, but writes very small and very large scores with an exponent.
    SELECT *, domain_score::VARCHAR AS shortest, try_cast(split_part(shortest, 'e', 2) AS INTEGER) AS exponent,
        translate(split_part(shortest, 'e', 1), '-.', '') AS digits, if(domain_score < 0, '-', '') AS sign
    FROM {{fact_domain_score}}
), measure_values AS (
    SELECT hospital_key, measure_key, 'ed' AS fact_source, start_date, end_date,
        NULL::INTEGER AS fiscal_year, reported_value, score_raw
    FROM {{fact_ed_measure}}
    UNION ALL
    SELECT hospital_key, measure_key, 'hvbp', NULL, NULL, fiscal_year, domain_score,
        CASE WHEN exponent IS NULL THEN shortest
            WHEN exponent < 0 THEN sign || '0.' || repeat('0', -exponent - 1) || digits
            ELSE sign || rpad(digits, exponent + 1, '0') || '.0' END
    FROM printed
)
SELECT ccn, fact_source, measure_id, start_date, end_date, fiscal_year, measure_name, domain,
    direction, unit, reported_value, score_raw
FROM measure_values
JOIN {{dim_hospital}} USING (hospital_key)
JOIN {{dim_measure}} USING (measure_key)
