WITH known AS (
    SELECT *
    FROM (SELECT unnest(['2026-01-01', '2026-04-01', '2026-07-01', '2026-10-01']::DATE[]) AS as_of)
    JOIN {{reading_lines}} ON submitted_at < as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, facility_id, measure_id, start_date, end_date
        ORDER BY submitted_at DESC, line_id DESC) = 1
)
SELECT as_of, facility_id, measure_id, start_date, end_date, score_raw, score_available
FROM known
QUALIFY row_number() OVER (
    PARTITION BY as_of, facility_id, measure_id ORDER BY end_date DESC, start_date DESC) = 1
