WITH checked (load_order, table_name, failed, input_rows) AS (
    SELECT 1, 'score_export', count(*) FILTER (NOT passed), (SELECT count(*) FROM score_export)
    FROM {{score_rule_report}}
    UNION ALL
    SELECT if(table_name = 'hospital_reference', 2, 3), table_name, count(*) FILTER (NOT passed), landed_rows
    FROM {{load_ed_source}}
    GROUP BY ALL
), halting AS (
    SELECT *, CASE
        WHEN load_order > min(load_order) FILTER (failed > 0) OVER () THEN 'skipped'
        WHEN failed > 0 THEN 'halted'
        ELSE 'landed' END AS status
    FROM checked
)
SELECT 'report' AS load_mode, table_name, 'landed' AS load_status, failed AS failed_checks,
    input_rows AS landed_rows
FROM checked
UNION ALL
SELECT 'halt', table_name, status, if(status = 'skipped', NULL, failed), if(status = 'landed', input_rows, 0)
FROM halting
