SELECT DISTINCT line_id, unnest(broken_rules) AS rule_name, facility_id, fiscal_year, total_raw
FROM {{score_lines}}
