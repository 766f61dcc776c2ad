WITH judged (table_name, is_bad) AS (
    SELECT 'hospital_reference',
        facility_id IN ('', 'NULL') OR coalesce(facility_name, '') IN ('', 'NULL')
        OR length(facility_id) > 6 OR length(facility_name) > 200 OR length(address) > 200
        OR length(city) > 100 OR length(nullif(state, 'NULL')) > 2 OR length(zip_code) > 10
        OR length(county) > 100 OR length(telephone_number) > 20
    FROM hospital_reference
    UNION ALL
    SELECT 'ed_readings',
        facility_id IN ('', 'NULL') OR measure_id IN ('', 'NULL')
        OR length(facility_id) > 6 OR length(measure_id) > 50 OR length(measure_name) > 500
        OR length(score_raw) > 50 OR length(sample_size) > 50 OR length(footnote) > 10
    FROM ed_readings
    UNION ALL
    SELECT 'hospital_scores',
        facility_id IN ('', 'NULL') OR coalesce(facility_name, '') IN ('', 'NULL')
        OR coalesce(state, '') IN ('', 'NULL')
        OR length(facility_id) > 6 OR length(facility_name) > 200 OR length(state) > 2
        OR length(city) > 100 OR length(zip_code) > 10 OR length(county) > 100
    FROM hospital_scores
)
SELECT t.table_name, count(j.table_name) AS source_rows, count(*) FILTER (is_bad) AS bad_rows,
    if(bad_rows = 0, source_rows, 0) AS loaded_rows
FROM (VALUES ('hospital_reference'), ('ed_readings'), ('hospital_scores')) t (table_name)
LEFT JOIN judged j ON j.table_name = t.table_name
GROUP BY t.table_name
