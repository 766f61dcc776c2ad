SELECT submitted_utc::DATE AS submitted_day, condition_name, count(*) AS row_count,
    count(*) FILTER (padded_id IS NULL) AS no_id,
    count(*) FILTER (coalesce(measure_id, '') = '') AS no_measure,
    count(*) FILTER (window_start IS NULL OR window_end IS NULL) AS bad_date,
    count(*) FILTER (coalesce(score, '') IN ('', 'Not Available', 'N/A')) AS withheld
FROM {{care_lines}}
GROUP BY ALL
