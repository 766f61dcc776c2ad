WITH incoming AS {{standardize_readings}}
SELECT i.*, CASE WHEN t.facility_id IS NULL THEN 'inserted'
    WHEN i IS NOT DISTINCT FROM t THEN 'unchanged' ELSE 'updated' END AS merge_action
FROM incoming i
LEFT JOIN ed_readings t USING (facility_id, measure_id, start_date, end_date)
UNION ALL
SELECT *, 'kept' FROM ed_readings ANTI JOIN incoming USING (facility_id, measure_id, start_date, end_date)
