SELECT if(grouping(state) = 1, 'all', 'state') AS rollup_level, state, count(*) AS hospitals,
    count(*) FILTER (present_in_ed AND present_in_hvbp) AS in_both,
    count(*) FILTER (NOT present_in_hvbp) AS ed_only,
    count(*) FILTER (NOT present_in_ed) AS hvbp_only,
    in_both / nullif(in_both + hvbp_only, 0) AS hvbp_match_rate
FROM {{dim_hospital}}
GROUP BY ROLLUP (state)
