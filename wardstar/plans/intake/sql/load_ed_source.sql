WITH h AS (
    SELECT repeat('0', 6 - length(facility_id)) || facility_id AS id, state FROM {{cleaned_hospitals}}
), r AS (
    SELECT repeat('0', 6 - length(facility_id)) || facility_id AS id, measure_id, start_date, end_date
    FROM {{cleaned_readings}}
), checks (table_name, check_name, counts, failure_count, landed_rows) AS (
    SELECT 'hospital_reference', 'unique[facility_id]', 'surplus rows',
        count(*) - count(DISTINCT [id]), count(*) FROM h
    UNION ALL SELECT 'hospital_reference', 'not_null[facility_id,state]', 'rows with a null',
        count(*) FILTER (id IS NULL OR state IS NULL), count(*) FROM h
    UNION ALL SELECT 'hospital_reference', 'row_count_min[3000]', 'rows missing',
        greatest(3000 - count(*), 0), count(*) FROM h
    UNION ALL SELECT 'ed_readings', 'unique[facility_id,measure_id,start_date,end_date]', 'surplus rows',
        count(*) - count(DISTINCT [id, measure_id, start_date::VARCHAR, end_date::VARCHAR]), count(*) FROM r
    UNION ALL SELECT 'ed_readings', 'not_null[facility_id,measure_id]', 'rows with a null',
        count(*) FILTER (id IS NULL OR measure_id IS NULL), count(*) FROM r
    UNION ALL SELECT 'ed_readings', 'row_count_min[20000]', 'rows missing',
        greatest(20000 - count(*), 0), count(*) FROM r
)
SELECT table_name, check_name, failure_count = 0 AS passed, failure_count,
    counts || ': ' || failure_count AS details, landed_rows
FROM checks
