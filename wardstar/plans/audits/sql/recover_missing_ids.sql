SELECT line_id, count(h.facility_id) AS candidates,
    CASE WHEN count(h.facility_id) = 1 THEN min(h.facility_id) END AS recovered_id
FROM (SELECT DISTINCT * FROM care_export WHERE coalesce(trim(facility_id, ' '), '') = '') c
LEFT JOIN hospital_reference h
    ON upper(nullif(trim(h.facility_name, ' '), '')) = upper(trim(c.facility_name, ' '))
    AND lpad(nullif(trim(h.zip_code, ' '), ''), 5, '0') = lpad(nullif(trim(c.zip_code, ' '), ''), 5, '0')
GROUP BY line_id
