-- The latest accepted line per hospital and fiscal year.
SELECT facility_id, fiscal_year, * EXCLUDE (facility_id, fiscal_year, line_id, submitted_at)
FROM {{accepted_score_lines}}
QUALIFY row_number() OVER (
    PARTITION BY facility_id, fiscal_year ORDER BY submitted_at DESC, line_id DESC) = 1
