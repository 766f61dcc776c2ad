SELECT hospital_key, measure_key, period_key, start_date, end_date, reported_value, score_raw,
    sample_size, footnote_code
FROM {{matched_readings}}
WHERE hospital_key IS NOT NULL AND measure_key IS NOT NULL AND period_key IS NOT NULL
