WITH members AS (
    SELECT ccn, ed_boarding_time_minutes, total_performance_score,
        unnest(['state', 'volume']) AS peer_group, unnest([state, ed_volume_category]) AS group_value
    FROM {{hospital_mart}}
)
SELECT m.ccn, m.peer_group,
    row_number() OVER (PARTITION BY m.ccn, m.peer_group
        ORDER BY p.ed_boarding_time_minutes NULLS LAST, p.ccn)::INTEGER AS peer_rank,
    p.ccn AS peer_ccn, p.ed_boarding_time_minutes AS peer_boarding_minutes,
    p.total_performance_score AS peer_total_score
FROM members m
JOIN members p ON p.peer_group = m.peer_group AND p.group_value = m.group_value AND p.ccn <> m.ccn
QUALIFY peer_rank <= 10
