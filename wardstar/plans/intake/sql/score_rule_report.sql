WITH s AS {{load_score_export}}, checks (check_name, counts, failure_count) AS (
    SELECT 'unique[facility_id,fiscal_year]', 'surplus rows',
        count(*) - count(DISTINCT [facility_id, fiscal_year::VARCHAR]) FROM s
    UNION ALL SELECT 'not_null[facility_id,fiscal_year,total_performance_score]', 'rows with a null', count(*)
        FROM s WHERE facility_id IS NULL OR fiscal_year IS NULL OR total_performance_score IS NULL
    UNION ALL SELECT 'row_count_min[2000]', 'rows missing', greatest(2000 - count(*), 0) FROM s
    UNION ALL SELECT 'range[clinical_outcomes_score]', 'values out of range', count(*)
        FROM s WHERE clinical_outcomes_score < 0
    UNION ALL SELECT 'range[safety_score]', 'values out of range', count(*)
        FROM s WHERE safety_score < 0
    UNION ALL SELECT 'range[person_community_score]', 'values out of range', count(*)
        FROM s WHERE person_community_score < 0
    UNION ALL SELECT 'range[efficiency_score]', 'values out of range', count(*)
        FROM s WHERE efficiency_score < 0
    UNION ALL SELECT 'range[total_performance_score]', 'values out of range', count(*)
        FROM s WHERE total_performance_score NOT BETWEEN 0 AND 100
)
SELECT check_name, failure_count = 0 AS passed, failure_count, counts || ': ' || failure_count AS details
FROM checks
