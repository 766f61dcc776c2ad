SELECT s.line_id AS score_line_id, r.line_id AS reading_line_id, facility_id, fiscal_year,
    total_performance_score, score_numeric AS boarding_minutes
FROM {{accepted_score_lines}} s
JOIN {{stream_ingest_readings}} r USING (facility_id)
WHERE measure_id = 'OP_18d' AND score_numeric IS NOT NULL
    AND r.submitted_at BETWEEN s.submitted_at - INTERVAL 90 DAY AND s.submitted_at
