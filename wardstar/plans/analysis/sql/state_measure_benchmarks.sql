SELECT state, measure_id, year(end_date)::INTEGER AS end_year, count(*) AS readings,
    count(DISTINCT ccn) AS hospitals, avg(reported_value) AS mean_value,
    sum(reported_value * sample_size) FILTER (sample_size > 0)
        / sum(sample_size) FILTER (sample_size > 0) AS weighted_mean,
    quantile_cont(reported_value, 0.5) AS median_value, quantile_cont(reported_value, 0.9) AS p90_value
FROM {{stage_readings}}
JOIN {{dim_hospital}} USING (ccn)
WHERE reported_value IS NOT NULL
GROUP BY ALL
