WITH stripped AS (
    SELECT *, trim(facility_id, ' ' || chr(9) || chr(10) || chr(13)) AS text FROM payment_factors
), p AS (
    SELECT fiscal_year, adjustment_factor,
        CASE WHEN text NOT IN ('', 'N/A', 'NA', 'NULL') THEN repeat('0', 6 - length(text)) || text END AS id
    FROM stripped
), checks (check_name, counts, failure_count) AS (
    SELECT 'unique[facility_id,fiscal_year]', 'surplus rows',
        count(*) - count(DISTINCT [id, fiscal_year::VARCHAR]) FROM p
    UNION ALL SELECT 'not_null[facility_id,fiscal_year,adjustment_factor]', 'rows with a null', count(*)
        FROM p WHERE id IS NULL OR fiscal_year IS NULL OR adjustment_factor IS NULL
    UNION ALL SELECT 'row_count_min[2000]', 'rows missing', greatest(2000 - count(*), 0) FROM p
    UNION ALL SELECT 'range[adjustment_factor]', 'values out of range', count(*)
        FROM p WHERE adjustment_factor NOT BETWEEN 0.98::DOUBLE AND 1.02::DOUBLE
    UNION ALL SELECT 'not_null[state]', NULL, -1
    UNION ALL SELECT 'range[base_revenue]', NULL, -1
)
SELECT check_name, failure_count = 0 AS passed, failure_count,
    coalesce(counts || ': ' || failure_count, 'a column is missing') AS details
FROM checks
