WITH written AS (
    SELECT facility_id, true AS from_ed FROM care_export WHERE condition_name = 'Emergency Department'
    UNION SELECT facility_id, false FROM score_export
), repaired AS (
    SELECT *, repeat('0', 6 - length(trim(facility_id, ' '))) || trim(facility_id, ' ') AS padded
    FROM written
    WHERE trim(facility_id, ' ') <> ''
), handled (id_handling, id, from_ed) AS (
    SELECT 'as_written', facility_id, from_ed FROM repaired
    UNION SELECT 'padded', padded, from_ed FROM repaired
    UNION SELECT 'zeros_lost', if(NOT from_ed AND regexp_full_match(padded, '\d+'),
        coalesce(nullif(ltrim(padded, '0'), ''), '0'), padded), from_ed FROM repaired
)
SELECT id_handling, count(*) FILTER (from_ed) AS ed_ids, count(*) FILTER (NOT from_ed) AS score_ids,
    count(id) - count(DISTINCT id) AS matched,
    count(DISTINCT id) - score_ids AS ed_only,
    count(DISTINCT id) - ed_ids AS score_only
FROM (VALUES ('as_written'), ('padded'), ('zeros_lost')) h (id_handling)
LEFT JOIN handled USING (id_handling)
GROUP BY id_handling
