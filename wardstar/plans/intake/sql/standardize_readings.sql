SELECT * EXCLUDE (line_id, submitted_at)
FROM {{reading_lines}}
QUALIFY row_number() OVER (
    PARTITION BY facility_id, measure_id, start_date, end_date
    ORDER BY submitted_at DESC, line_id DESC) = 1
