WITH written AS (
    SELECT facility_id, repeat('0', 6 - length(trim(facility_id, ' '))) || trim(facility_id, ' ') AS padded
    FROM (SELECT facility_id FROM care_export UNION SELECT facility_id FROM score_export)
    WHERE trim(facility_id, ' ') <> ''
)
SELECT left(padded, 6) AS short_id, list_sort(list(facility_id)) AS spellings,
    list_sort(list(DISTINCT padded)) AS padded_ids, count(DISTINCT padded) > 1 AS merges_hospitals
FROM written
GROUP BY short_id
HAVING count(*) > 1
