WITH cells (model_name, column_name, value) AS (
    SELECT 'stage_hospitals', 'ccn', ccn FROM {{stage_hospitals}}
    UNION ALL
    SELECT 'stage_scores', unnest(['ccn,fiscal_year', 'ccn', 'fiscal_year', 'total_performance_score']),
        unnest([fiscal_year || ',' || ccn, ccn, fiscal_year::VARCHAR, total_performance_score::VARCHAR])
    FROM {{stage_scores}}
    UNION ALL
    SELECT 'stage_readings', unnest(['ccn', 'measure_id']), unnest([ccn, measure_id])
    FROM {{stage_readings}}
    UNION ALL
    SELECT 'ed_summary', 'ccn', ccn FROM {{ed_summary}}
    UNION ALL
    SELECT 'dim_hospital', unnest(['hospital_key', 'ccn', 'present_in_ed', 'present_in_hvbp']),
        unnest([hospital_key, ccn, present_in_ed::VARCHAR, present_in_hvbp::VARCHAR])
    FROM {{dim_hospital}}
    UNION ALL
    SELECT 'dim_measure', unnest(['measure_key', 'source', 'direction']),
        unnest([measure_key, source, direction])
    FROM {{dim_measure}}
    UNION ALL
    SELECT 'dim_fiscal_period', 'fiscal_period_key', fiscal_period_key FROM {{dim_fiscal_period}}
    UNION ALL
    SELECT 'fact_ed_measure', unnest(['hospital_key', 'measure_key', 'period_key']),
        unnest([hospital_key, measure_key, period_key])
    FROM {{fact_ed_measure}}
    UNION ALL
    SELECT 'fact_domain_score', unnest(['hospital_key', 'domain_score']),
        unnest([hospital_key, domain_score::VARCHAR])
    FROM {{fact_domain_score}}
    UNION ALL
    SELECT 'fact_performance', unnest(['hospital_key,fiscal_year', 'hospital_key', 'total_performance_score']),
        unnest([hospital_key || fiscal_year, hospital_key, total_performance_score::VARCHAR])
    FROM {{fact_performance}}
    UNION ALL
    SELECT 'hospital_mart', 'hospital_key', hospital_key FROM {{hospital_mart}}
), declared (model_name, column_name, test_names) AS (
    VALUES ('stage_hospitals', 'ccn', ['unique', 'not_null']),
        ('stage_scores', 'ccn,fiscal_year', ['unique']),
        ('stage_scores', 'ccn', ['not_null']),
        ('stage_scores', 'fiscal_year', ['not_null']),
        ('stage_scores', 'total_performance_score', ['not_null']),
        ('stage_readings', 'ccn', ['not_null']),
        ('stage_readings', 'measure_id', ['not_null', 'accepted_values']),
        ('ed_summary', 'ccn', ['unique', 'not_null']),
        ('dim_hospital', 'hospital_key', ['unique', 'not_null']),
        ('dim_hospital', 'ccn', ['unique', 'not_null', 'expression']),
        ('dim_hospital', 'present_in_ed', ['not_null']),
        ('dim_hospital', 'present_in_hvbp', ['not_null']),
        ('dim_measure', 'measure_key', ['unique', 'not_null']),
        ('dim_measure', 'source', ['accepted_values']),
        ('dim_measure', 'direction', ['accepted_values']),
        ('dim_fiscal_period', 'fiscal_period_key', ['unique', 'not_null']),
        ('fact_ed_measure', 'hospital_key', ['relationships', 'not_null']),
        ('fact_ed_measure', 'measure_key', ['relationships', 'not_null']),
        ('fact_ed_measure', 'period_key', ['relationships', 'not_null']),
        ('fact_domain_score', 'hospital_key', ['relationships', 'not_null']),
        ('fact_domain_score', 'domain_score', ['expression']),
        ('fact_performance', 'hospital_key,fiscal_year', ['unique']),
        ('fact_performance', 'hospital_key', ['relationships', 'not_null']),
        ('fact_performance', 'total_performance_score', ['not_null', 'expression']),
        ('hospital_mart', 'hospital_key', ['unique', 'not_null'])
), tests AS (
    SELECT model_name, unnest(test_names) AS test_name, column_name FROM declared
), counted AS (
    SELECT model_name, column_name, value, count(*) AS n FROM cells GROUP BY ALL
), dimension_keys AS (
    SELECT replace(column_name, 'fiscal_', '') || value FROM cells
    WHERE starts_with(model_name, 'dim_') AND ends_with(column_name, '_key')
)
SELECT model_name, test_name, column_name,
    coalesce(sum(CASE
        WHEN value IS NULL THEN if(test_name = 'not_null', n, 0)
        WHEN test_name = 'unique' THEN (n > 1)::INTEGER
        WHEN test_name = 'relationships' THEN if(column_name || value IN (FROM dimension_keys), 0, n)
        WHEN test_name = 'expression' AND column_name = 'ccn' THEN if(length(value) = 6, 0, n)
        WHEN test_name = 'expression' THEN if(try_cast(value AS DOUBLE) BETWEEN 0 AND 100, 0, n)
        WHEN test_name = 'accepted_values' THEN (NOT list_contains(CASE column_name
            WHEN 'measure_id' THEN ['EDV', 'OP_18a', 'OP_18b', 'OP_18c', 'OP_18d', 'OP_22', 'OP_23']
            WHEN 'source' THEN ['hvbp', 'ed_throughput']
            ELSE ['higher_is_better', 'lower_is_better', 'not_applicable'] END, value))::INTEGER
    END), 0)::BIGINT AS failures,
    failures = 0 AS passed
FROM tests
LEFT JOIN counted USING (model_name, column_name)
GROUP BY model_name, test_name, column_name
