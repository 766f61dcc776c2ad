WITH lines AS (
    SELECT *, measure_id IN (SELECT measure_id FROM measure_reference WHERE source = 'ed_throughput') AS known
    FROM {{care_lines}}
    WHERE is_ed AND measure_id <> ''
), offences (check_name, bad_value, padded_id) AS (
    SELECT 'measure_id', measure_id, padded_id FROM lines WHERE NOT known
    UNION ALL
    SELECT 'volume_class', score, padded_id FROM lines
    WHERE measure_id = 'EDV' AND score NOT IN ('', 'low', 'medium', 'high', 'very high', 'Not Available', 'N/A')
    UNION ALL
    SELECT 'numeric_score', score, padded_id FROM lines
    WHERE known AND measure_id <> 'EDV' AND score NOT IN ('', 'Not Available', 'N/A') AND score_number IS NULL
)
SELECT check_name, bad_value, count(*) AS row_count, count(DISTINCT padded_id) AS hospitals
FROM offences
GROUP BY ALL
