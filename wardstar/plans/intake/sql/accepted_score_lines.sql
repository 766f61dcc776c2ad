-- The typed score lines that break no rule, each once.
SELECT DISTINCT * EXCLUDE (total_raw, broken_rules)
FROM {{score_lines}}
WHERE len(broken_rules) = 0
