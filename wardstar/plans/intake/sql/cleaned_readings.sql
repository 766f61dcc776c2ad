-- The readings with their text stripped and null tokens made null.
WITH stripped AS (
    SELECT facility_id AS stored_id, start_date, end_date, score_numeric, score_available,
        trim(COLUMNS('facility_id|measure_|score_raw|sample_size|footnote'),
            ' ' || chr(9) || chr(10) || chr(13))
    FROM ed_readings
)
SELECT stored_id, start_date, end_date, score_numeric, score_available,
    nullif(nullif(nullif(nullif(
        COLUMNS('facility_id|measure_|score_raw|sample_size|footnote'), ''), 'N/A'), 'NA'), 'NULL')
FROM stripped
