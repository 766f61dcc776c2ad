WITH RECURSIVE details AS (
    SELECT facility_id,
        nullif(nullif(nullif(upper(trim(COLUMNS('telephone_number|address|zip_code'), ' ')), ''), 'UNKNOWN'), 'NULL')
    FROM hospital_reference
), links AS (
    SELECT a.facility_id AS one, b.facility_id AS other FROM details a JOIN details b USING (telephone_number)
    UNION
    SELECT a.facility_id, b.facility_id FROM details a JOIN details b USING (address, zip_code)
), reach (facility_id, reached) AS (
    SELECT facility_id, facility_id FROM hospital_reference
    UNION
    SELECT facility_id, other FROM reach JOIN links ON one = reached
)
SELECT facility_id, min(reached) AS site_id, count(*) AS site_size FROM reach GROUP BY facility_id
