WITH recent AS (
    SELECT ccn, measure_id, state, end_date, reported_value,
        if(direction = 'lower_is_better', -reported_value, reported_value) AS merit
    FROM {{stage_readings}}
    JOIN {{dim_hospital}} USING (ccn)
    JOIN measure_reference USING (measure_id)
    WHERE reported_value IS NOT NULL AND direction IN ('lower_is_better', 'higher_is_better')
    QUALIFY row_number() OVER (PARTITION BY ccn, measure_id ORDER BY end_date DESC, start_date DESC) = 1
)
SELECT * EXCLUDE (merit),
    percent_rank() OVER (PARTITION BY measure_id ORDER BY merit) AS national_percentile,
    percent_rank() OVER (PARTITION BY measure_id, state ORDER BY merit) AS state_percentile
FROM recent
