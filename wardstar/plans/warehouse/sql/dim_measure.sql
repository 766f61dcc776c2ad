SELECT md5(measure_id) AS measure_key, measure_id, measure_name, source, domain, direction, unit
FROM measure_reference
