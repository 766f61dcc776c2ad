SELECT * FROM (
    SELECT facility_id AS ccn,
        unnest(['facility_name', 'city', 'state', 'zip_code', 'county']) AS attribute_name, fiscal_year,
        unnest([h.facility_name, h.city, h.state, h.zip_code, h.county]) AS ed_value,
        unnest([s.facility_name, s.city, s.state, s.zip_code, s.county]) AS hvbp_value
    FROM hospital_reference h
    JOIN (
        SELECT * FROM hospital_scores QUALIFY fiscal_year = max(fiscal_year) OVER (PARTITION BY facility_id)
    ) s USING (facility_id)
)
WHERE upper(trim(ed_value, ' ')) <> upper(trim(hvbp_value, ' '))
