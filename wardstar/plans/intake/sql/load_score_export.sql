SELECT * EXCLUDE (submitted_at, total_raw, broken_rules)
FROM {{score_lines}}
