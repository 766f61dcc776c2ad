WITH mart AS (
    SELECT *, struct_pack(ccn, hospital_name, state, ed_volume_category, ed_boarding_time_minutes,
        total_performance_score) AS peer
    FROM {{hospital_mart}}
)
SELECT request_id, m.ccn, ed_boarding_time_minutes, boarding_time_percentile_in_state,
    boarding_time_percentile_in_volume_peer_group,
    coalesce((
        SELECT list(p.peer ORDER BY p.ed_boarding_time_minutes NULLS LAST, p.ccn) FROM mart p
        WHERE p.state = m.state AND p.ccn <> m.ccn
    ), [])[:coalesce(row_limit, 10)] AS state_peers,
    coalesce((
        SELECT list(p.peer ORDER BY p.ed_boarding_time_minutes NULLS LAST, p.ccn) FROM mart p
        WHERE p.ed_volume_category = m.ed_volume_category AND p.ccn <> m.ccn
    ), [])[:coalesce(row_limit, 10)] AS volume_peers
FROM read_requests r
JOIN mart m ON m.ccn = r.ccn
WHERE endpoint = 'peers' AND coalesce(row_limit, 10) BETWEEN 1 AND 50
