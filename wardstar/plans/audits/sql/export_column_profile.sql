-- The added row has no line id and is never counted; it keeps the columns of an empty export listed.
WITH lines AS (FROM care_export UNION ALL BY NAME SELECT NULL::BIGINT AS line_id)
SELECT column_name, count(line_id) AS row_count,
    count(line_id) FILTER (value IS NULL) AS null_rows,
    count(*) FILTER (regexp_full_match(value, ' *')) AS blank_rows,
    count(*) FILTER (value IN ('Not Available', 'N/A')) AS sentinel_rows,
    count(*) FILTER (starts_with(value, ' ') OR ends_with(value, ' ')) AS untrimmed_rows,
    count(*) FILTER (regexp_full_match(value, '0\d+')) AS leading_zero_rows,
    count(DISTINCT value) AS distinct_values,
    max(length(value))::INTEGER AS max_length
FROM lines UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line_id, submitted_at))))
GROUP BY column_name
