WITH exported_hospitals AS (
    WITH hospital_reference AS {{standardize_hospitals}}
    SELECT * REPLACE (stored_id AS facility_id) FROM {{cleaned_hospitals}}
), exported_readings AS (
    WITH ed_readings AS {{standardize_readings}}
    SELECT * REPLACE (stored_id AS facility_id) FROM {{cleaned_readings}}
)
SELECT * FROM (
    WITH hospital_reference AS (FROM exported_hospitals),
        ed_readings AS (FROM exported_readings),
        hospital_scores AS {{latest_scores}}
    SELECT * FROM {{hospital_mart}}
)
