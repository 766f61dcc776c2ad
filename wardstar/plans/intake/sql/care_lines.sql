-- Every row of the care export, with its padded id and its parsed window beside the raw text.
SELECT *,
    make_timestamp(epoch_us(submitted_at)) AS submitted_utc,
    coalesce(condition_name = 'Emergency Department', false) AS is_ed,
    repeat('0', 6 - length(trim(facility_id, ' '))) || nullif(trim(facility_id, ' '), '') AS padded_id,
    CASE WHEN regexp_full_match(start_date, '\d\d/\d\d/\d{4}') AND start_date NOT LIKE '%/0000'
        THEN try_strptime(start_date, '%m/%d/%Y')::DATE END AS window_start,
    CASE WHEN regexp_full_match(end_date, '\d\d/\d\d/\d{4}') AND end_date NOT LIKE '%/0000'
        THEN try_strptime(end_date, '%m/%d/%Y')::DATE END AS window_end,
    CASE WHEN regexp_full_match(score, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(score AS DOUBLE)) THEN try_cast(score AS DOUBLE) END AS score_number
FROM care_export
