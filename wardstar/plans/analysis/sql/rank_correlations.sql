-- Spearman's and Pearson's correlation per `pair_group` of a table `pairs (pair_group, x, y)`.
-- The p-value integrates the density of the correlation's angle, cos ^ (n - 3), by the midpoint rule.
WITH ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY pair_group ORDER BY x)
            + (count(*) OVER (PARTITION BY pair_group, x) - 1) / 2 AS x_rank,
        rank() OVER (PARTITION BY pair_group ORDER BY y)
            + (count(*) OVER (PARTITION BY pair_group, y) - 1) / 2 AS y_rank
    FROM pairs
    WHERE x IS NOT NULL AND y IS NOT NULL
), correlated AS (
    SELECT pair_group, count(*) AS n_pairs,
        count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y) AS is_defined,
        if(is_defined, corr(x, y), NULL) AS pearson_r,
        if(is_defined, least(greatest(corr(x_rank, y_rank), -1), 1), NULL) AS rho
    FROM ranked
    GROUP BY pair_group
)
SELECT *,
    list_sum([sin(acos(abs(rho)) * (step + 0.5) / 20000) ^ (n_pairs - 3) FOR step IN range(20000)])
        / list_sum([sin(pi() / 2 * (step + 0.5) / 20000) ^ (n_pairs - 3) FOR step IN range(20000)])
        * acos(abs(rho)) / (pi() / 2) AS p_value
FROM correlated
