SELECT ccn, state, ed_volume_category, count(*) OVER stratum AS stratum_size,
    (stratum_size + 19) // 20 AS sample_count, stratum_size / sample_count AS sample_weight
FROM {{hospital_mart}}
WINDOW stratum AS (PARTITION BY state, ed_volume_category)
QUALIFY row_number() OVER (stratum ORDER BY hospital_key) <= sample_count
