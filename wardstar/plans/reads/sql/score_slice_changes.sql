-- The columns of changed_score_slices other than its two digests, whose form is free.
WITH merged AS (SELECT * EXCLUDE (merge_action) FROM {{merge_scores}}), versions AS (
    SELECT * EXCLUDE (is_after), count(*) FILTER (NOT is_after) AS n_before, count(*) FILTER (is_after) AS n_after
    FROM (SELECT *, false AS is_after FROM hospital_scores UNION ALL SELECT *, true FROM merged)
    GROUP BY ALL
)
SELECT fiscal_year, state, sum(n_before)::BIGINT AS rows_before, sum(n_after)::BIGINT AS rows_after,
    bool_or(n_before <> n_after) AS changed
FROM versions
GROUP BY ALL
