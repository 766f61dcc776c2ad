WITH pairs AS (
    SELECT {fiscal_year: f.fiscal_year, domain: f.domain, care_year: f.fiscal_year - p.lag_years} AS pair_group,
        max(r.reported_value) AS x, f.domain_score AS y, f.hospital_key
    FROM {{fact_domain_score}} f
    JOIN {{dim_fiscal_period}} p USING (fiscal_period_key)
    JOIN {{stage_readings}} r ON md5(r.ccn) = f.hospital_key AND r.measure_id = 'OP_18d'
        AND year(r.end_date) = f.fiscal_year - p.lag_years
    GROUP BY ALL
)
SELECT pair_group.fiscal_year, pair_group.domain, pair_group.care_year, n_pairs, round(rho, 6) AS spearman_rho
FROM {{rank_correlations}}
