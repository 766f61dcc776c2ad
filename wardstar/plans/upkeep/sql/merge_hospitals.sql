WITH incoming AS {{standardize_hospitals}}, resolved AS (
    SELECT facility_id,
        coalesce(nullif(i.facility_name, 'UNKNOWN'), t.facility_name) AS facility_name,
        coalesce(nullif(i.address, 'UNKNOWN'), t.address) AS address,
        coalesce(nullif(i.city, 'UNKNOWN'), t.city) AS city,
        coalesce(nullif(i.state, 'UNKNOWN'), t.state) AS state,
        coalesce(nullif(i.zip_code, 'UNKNOWN'), t.zip_code) AS zip_code,
        coalesce(nullif(i.county, 'UNKNOWN'), t.county) AS county,
        coalesce(nullif(i.telephone_number, 'UNKNOWN'), t.telephone_number) AS telephone_number
    FROM incoming i
    JOIN hospital_reference t USING (facility_id)
)
SELECT *, 'inserted' AS merge_action FROM incoming ANTI JOIN hospital_reference USING (facility_id)
UNION ALL SELECT *, 'kept' FROM hospital_reference ANTI JOIN incoming USING (facility_id)
UNION ALL SELECT *, 'updated' FROM (FROM resolved EXCEPT FROM hospital_reference)
UNION ALL SELECT *, 'unchanged' FROM (FROM resolved INTERSECT FROM hospital_reference)
