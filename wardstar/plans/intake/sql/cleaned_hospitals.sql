-- The hospital reference table with its text stripped and null tokens made null.
WITH stripped AS (
    SELECT facility_id AS stored_id, trim(COLUMNS(*), ' ' || chr(9) || chr(10) || chr(13))
    FROM hospital_reference
)
SELECT stored_id, nullif(nullif(nullif(nullif(COLUMNS(* EXCLUDE (stored_id)), ''), 'N/A'), 'NA'), 'NULL')
FROM stripped
