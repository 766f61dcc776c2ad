SELECT ccn, measure_id, start_date, end_date, reported_value,
    q1 - 3 * (q3 - q1) AS lower_fence, q3 + 3 * (q3 - q1) AS upper_fence
FROM (
    SELECT *, quantile_cont(reported_value, 0.25) OVER peers AS q1,
        quantile_cont(reported_value, 0.75) OVER peers AS q3
    FROM {{stage_readings}}
    WINDOW peers AS (PARTITION BY measure_id, year(end_date))
)
WHERE reported_value < lower_fence OR reported_value > upper_fence
