SELECT facility_id, measure_id, start_date, end_date, count(*) AS row_count,
    count(DISTINCT line_id) AS line_count, count(DISTINCT coalesce(score_raw, '')) AS score_count,
    first(score_raw ORDER BY submitted_at, line_id) AS first_score,
    last(score_raw ORDER BY submitted_at, line_id) AS latest_score
FROM {{reading_lines}}
GROUP BY ALL
HAVING count(*) > 1
