WITH judged AS (
    SELECT date_trunc('month', submitted_utc)::DATE AS submitted_month, CASE
        WHEN NOT is_ed THEN 'other_condition'
        WHEN padded_id IS NULL THEN 'no_id'
        WHEN coalesce(measure_id, '') = '' THEN 'no_measure'
        WHEN window_start IS NULL OR window_end IS NULL THEN 'bad_date'
        WHEN row_number() OVER (PARTITION BY is_ed, padded_id, measure_id, window_start, window_end
            ORDER BY submitted_at DESC, line_id DESC) = 1 THEN 'kept'
        ELSE 'superseded' END AS outcome
    FROM {{care_lines}}
)
SELECT submitted_month, outcome, count(*) AS row_count FROM judged GROUP BY ALL
