SELECT ccn,
    max(score_raw) FILTER (measure_id = 'EDV') AS ed_volume_category,
    max(reported_value) FILTER (measure_id = 'OP_18a') AS median_arrival_to_departure_minutes,
    max(reported_value) FILTER (measure_id = 'OP_18b') AS median_time_excl_transfers_minutes,
    max(reported_value) FILTER (measure_id = 'OP_18c') AS median_time_psych_minutes,
    max(reported_value) FILTER (measure_id = 'OP_18d') AS ed_boarding_time_minutes,
    max(reported_value) FILTER (measure_id = 'OP_22') AS left_without_being_seen_pct,
    max(reported_value) FILTER (measure_id = 'OP_23') AS head_ct_timely_pct
FROM {{stage_readings}}
GROUP BY ccn
