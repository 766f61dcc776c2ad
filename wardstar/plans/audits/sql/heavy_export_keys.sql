SELECT key_name, key_value, count(*) AS estimated_rows, (SELECT count(*) FROM care_export) AS total_rows
FROM care_export UNPIVOT (key_value FOR key_name IN (facility_id, state, measure_id))
GROUP BY key_name, key_value
HAVING 100 * count(*) > (SELECT count(*) FROM care_export)
