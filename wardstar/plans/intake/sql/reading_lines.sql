-- The typed reading of every usable emergency row.
SELECT line_id, submitted_utc AS submitted_at, padded_id AS facility_id, measure_id,
    nullif(measure_name, '') AS measure_name,
    window_start AS start_date,
    window_end AS end_date,
    CASE WHEN measure_id IN ('OP_18a', 'OP_18b', 'OP_18c', 'OP_18d') THEN score_number END AS score_numeric,
    nullif(score, '') AS score_raw,
    coalesce(score NOT IN ('', 'Not Available', 'N/A'), false) AS score_available,
    nullif(sample_size, '') AS sample_size,
    nullif(footnote, '') AS footnote
FROM {{care_lines}}
WHERE is_ed AND measure_id <> '' AND padded_id IS NOT NULL
    AND window_start IS NOT NULL AND window_end IS NOT NULL
