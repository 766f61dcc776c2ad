WITH merged_hospitals AS {{merge_hospitals}},
merged_readings AS {{merge_readings}},
merged_scores AS {{merge_scores}},
old_mart AS {{hospital_mart}},
new_mart AS (
    WITH hospital_reference AS (FROM merged_hospitals),
        ed_readings AS (FROM merged_readings),
        hospital_scores AS (FROM merged_scores)
    SELECT * FROM {{hospital_mart}}
), unchanged AS (
    SELECT * EXCLUDE (boarding_time_percentile_in_state, boarding_time_percentile_in_volume_peer_group)
    FROM new_mart
    INTERSECT
    SELECT * EXCLUDE (boarding_time_percentile_in_state, boarding_time_percentile_in_volume_peer_group)
    FROM old_mart
)
SELECT ccn, state, ed_volume_category, ed_boarding_time_minutes, total_performance_score,
    synthetic_tier_label, boarding_time_percentile_in_state, boarding_time_percentile_in_volume_peer_group,
    CASE WHEN ccn IN (SELECT ccn FROM unchanged) THEN 'same'
        WHEN ccn IN (SELECT ccn FROM old_mart) THEN 'changed' ELSE 'new' END AS change_kind
FROM new_mart
