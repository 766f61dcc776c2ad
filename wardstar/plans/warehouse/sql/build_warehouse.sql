SELECT 'dim_hospital' AS table_name, count(*) AS row_count, count(DISTINCT hospital_key) AS hospitals
FROM {{dim_hospital}}
UNION ALL SELECT 'dim_measure', count(*), NULL FROM {{dim_measure}}
UNION ALL SELECT 'dim_fiscal_period', count(*), NULL FROM {{dim_fiscal_period}}
UNION ALL SELECT 'fact_ed_measure', count(*), count(DISTINCT hospital_key) FROM {{fact_ed_measure}}
UNION ALL SELECT 'fact_domain_score', count(*), count(DISTINCT hospital_key) FROM {{fact_domain_score}}
UNION ALL SELECT 'fact_performance', count(*), count(DISTINCT hospital_key) FROM {{fact_performance}}
UNION ALL SELECT 'hospital_mart', count(*), count(DISTINCT hospital_key) FROM {{hospital_mart}}
