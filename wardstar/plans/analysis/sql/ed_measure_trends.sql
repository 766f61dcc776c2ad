SELECT ccn, measure_id, start_date, end_date, reported_value,
    lag(reported_value) OVER series AS previous_value, lag(end_date) OVER series AS previous_end_date,
    reported_value - previous_value AS value_change,
    CASE WHEN value_change = 0 THEN 'same'
        WHEN (value_change > 0) = (direction = 'higher_is_better') THEN 'better'
        WHEN value_change IS NOT NULL THEN 'worse' END AS trend
FROM {{stage_readings}}
JOIN measure_reference USING (measure_id)
WHERE reported_value IS NOT NULL AND direction IN ('lower_is_better', 'higher_is_better')
WINDOW series AS (PARTITION BY ccn, measure_id ORDER BY end_date, start_date)
