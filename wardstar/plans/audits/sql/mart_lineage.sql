-- Starts from the finished mart, and looks for the standing lines that say what it shows.
WITH mart AS {{refresh_from_exports}},
shown AS (
    UNPIVOT (SELECT ccn, COLUMNS('_minutes$|_pct$|_score$|volume_category')::VARCHAR FROM mart)
    ON COLUMNS(* EXCLUDE ccn) INTO NAME column_name VALUE figure
), measures(measure_id, column_name) AS (
    VALUES ('EDV', 'ed_volume_category'), ('OP_18a', 'median_arrival_to_departure_minutes'),
        ('OP_18b', 'median_time_excl_transfers_minutes'), ('OP_18c', 'median_time_psych_minutes'),
        ('OP_18d', 'ed_boarding_time_minutes'), ('OP_22', 'left_without_being_seen_pct'),
        ('OP_23', 'head_ct_timely_pct')
), readings AS (
    SELECT *, ' ' || chr(9) || chr(10) || chr(13) AS blanks,
        count(DISTINCT line_id) OVER reading - 1 AS superseded_lines
    FROM {{reading_lines}}
    WINDOW reading AS (PARTITION BY facility_id, measure_id, start_date, end_date)
    QUALIFY row_number() OVER (reading ORDER BY submitted_at DESC, line_id DESC) = 1
), sheets AS (
    SELECT *, count(*) OVER hospital - 1 AS superseded_lines
    FROM {{accepted_score_lines}}
    WHERE fiscal_year = 2026
    WINDOW hospital AS (PARTITION BY facility_id)
    QUALIFY row_number() OVER (hospital ORDER BY submitted_at DESC, line_id DESC) = 1
)
SELECT s.ccn, s.column_name, 'care_export' AS source_table, r.line_id, r.submitted_at,
    e.facility_id AS raw_facility_id, e.score AS raw_value, r.superseded_lines
FROM shown s
JOIN measures m USING (column_name)
JOIN readings r ON r.facility_id = s.ccn AND trim(r.measure_id, r.blanks) = m.measure_id
JOIN care_export e ON e.line_id = r.line_id
WHERE if(m.measure_id = 'EDV', trim(r.score_raw, r.blanks) = s.figure,
    r.score_raw NOT LIKE '%\_%' ESCAPE '\'
    AND try_cast(trim(r.score_raw, r.blanks) AS DOUBLE) = try_cast(s.figure AS DOUBLE))
QUALIFY row_number() OVER (PARTITION BY s.ccn, s.column_name ORDER BY r.submitted_at DESC, r.line_id DESC) = 1
UNION
SELECT s.ccn, s.column_name, 'score_export', t.line_id, t.submitted_at, e.facility_id,
    CASE s.column_name
        WHEN 'clinical_outcomes_score' THEN e.weighted_normalized_clinical_outcomes_domain_score
        WHEN 'safety_score' THEN e.weighted_safety_domain_score
        WHEN 'person_community_score' THEN e.weighted_person_and_community_engagement_domain_score
        WHEN 'efficiency_score' THEN e.weighted_efficiency_and_cost_reduction_domain_score
        ELSE e.total_performance_score END,
    t.superseded_lines
FROM shown s
JOIN sheets t ON t.facility_id = s.ccn
JOIN score_export e ON e.line_id = t.line_id
WHERE s.column_name LIKE '%score'
