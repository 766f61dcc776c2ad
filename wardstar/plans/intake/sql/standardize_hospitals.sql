SELECT * EXCLUDE (line_id, submitted_at)
FROM {{hospital_lines}}
QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY submitted_at DESC, line_id DESC) = 1
