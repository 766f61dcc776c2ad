SELECT DISTINCT line_id, submitted_at, facility_id, measure_id, start_date, end_date, score_numeric,
    score_raw, score_available
FROM {{reading_lines}}
