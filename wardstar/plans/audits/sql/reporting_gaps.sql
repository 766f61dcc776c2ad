-- A gap starts the day after a window that no other continues, and lasts until the next window.
WITH windows AS (
    SELECT facility_id AS ccn, measure_id, start_date, end_date FROM ed_readings
    WHERE score_available AND start_date <= end_date
)
SELECT ccn, measure_id, w.end_date + 1 AS gap_start, min(later.start_date) - 1 AS gap_end,
    (gap_end - gap_start + 1)::INTEGER AS gap_days
FROM windows w
JOIN windows later USING (ccn, measure_id)
WHERE later.end_date > w.end_date
GROUP BY ccn, measure_id, w.end_date
HAVING min(later.start_date) > w.end_date + 1
