-- Every staged reading with the dimension keys that it has.
SELECT r.*, h.hospital_key, m.measure_key, (
    SELECT arg_max(p.fiscal_period_key, p.fiscal_year)
    FROM {{dim_fiscal_period}} p
    WHERE p.domain = if(r.measure_id IN ('EDV', 'OP_22'), 'ed_annual', 'ed_rolling12')
        AND r.end_date BETWEEN p.performance_start AND p.performance_end) AS period_key
FROM {{stage_readings}} r
LEFT JOIN {{dim_hospital}} h ON h.ccn = r.ccn
LEFT JOIN {{dim_measure}} m ON m.measure_id = r.measure_id
