SELECT md5(fiscal_year || '-' || domain) AS fiscal_period_key, fiscal_year, domain,
    performance_start, performance_end, lag_years, lag_note
FROM fiscal_period_reference
