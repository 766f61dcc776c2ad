-- The true counts that approx_reporting_hospitals estimates.
WITH lines AS (
    SELECT measure_id, date_trunc('month', submitted_utc)::DATE AS submitted_month, padded_id
    FROM {{care_lines}}
    WHERE measure_id IS NOT NULL AND padded_id IS NOT NULL
)
SELECT measure_id, submitted_month, count(*) AS row_count, count(DISTINCT padded_id) AS hospitals_in_month,
    (SELECT count(DISTINCT e.padded_id) FROM lines e
        WHERE e.measure_id = l.measure_id AND e.submitted_month <= l.submitted_month) AS hospitals_to_date
FROM lines l
GROUP BY measure_id, submitted_month
