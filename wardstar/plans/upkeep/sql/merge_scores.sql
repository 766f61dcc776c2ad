WITH incoming AS {{latest_scores}}
SELECT i.*, CASE WHEN t.facility_id IS NULL THEN 'inserted'
    WHEN i IS NOT DISTINCT FROM t THEN 'unchanged' ELSE 'updated' END AS merge_action
FROM incoming i
LEFT JOIN hospital_scores t USING (facility_id, fiscal_year)
UNION ALL
SELECT *, 'kept' FROM hospital_scores ANTI JOIN incoming USING (facility_id, fiscal_year)
