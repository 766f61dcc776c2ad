WITH submissions AS (
    SELECT *, [facility_name, state, zip_code] AS attributes
    FROM {{hospital_lines}}
    QUALIFY row_number() OVER (PARTITION BY facility_id, submitted_at ORDER BY line_id DESC) = 1
), changes AS (
    SELECT * FROM submissions
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY facility_id ORDER BY submitted_at)
)
SELECT facility_id, (row_number() OVER versions)::INTEGER AS version_number, facility_name, state, zip_code,
    submitted_at AS valid_from, lead(submitted_at) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW versions AS (PARTITION BY facility_id ORDER BY submitted_at)
