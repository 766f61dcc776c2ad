SELECT table_name, if(starts_with(table_name, 'dim_'), 1, 2) AS built_in_run, row_count
FROM {{build_warehouse}}
