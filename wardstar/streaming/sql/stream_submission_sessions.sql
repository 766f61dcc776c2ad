WITH marked AS (
    SELECT padded_id, submitted_utc, is_ed,
        submitted_utc > lag(submitted_utc) OVER (PARTITION BY padded_id ORDER BY submitted_utc)
            + INTERVAL 30 MINUTE AS after_pause
    FROM {{care_lines}}
    WHERE padded_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY padded_id ORDER BY submitted_utc) AS pauses
    FROM marked
)
SELECT padded_id AS facility_id, min(submitted_utc) AS session_start, max(submitted_utc) AS session_end,
    count(*) AS row_count, count(*) FILTER (is_ed) AS ed_rows
FROM numbered
GROUP BY padded_id, pauses
