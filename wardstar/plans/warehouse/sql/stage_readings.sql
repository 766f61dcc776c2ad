SELECT facility_id AS ccn, measure_id, measure_name, start_date, end_date,
    CASE WHEN score_available AND isfinite(try_cast(score_raw AS DOUBLE))
        AND regexp_full_match(score_raw, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(score_raw AS DOUBLE) END AS reported_value,
    score_raw, score_available,
    CASE WHEN regexp_full_match(sample_size, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(round(try_cast(sample_size AS DOUBLE)) AS INTEGER) END AS sample_size,
    footnote AS footnote_code
FROM ed_readings
