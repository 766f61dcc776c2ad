WITH asked AS (
    SELECT r.*, coalesce(row_limit, 50) AS page_size,
        coalesce(starts_with(sort_by, '-'), false) AS descending,
        coalesce(nullif(ltrim(sort_by, '-'), ''), 'ccn') AS field,
        field IN ('total_performance_score', 'ed_boarding_time_minutes') AS is_numeric,
        (if(is_numeric, page_cursor.last_number, NULL), if(is_numeric, NULL, page_cursor.last_text),
            page_cursor.last_ccn) AS cursor_place,
        if(is_numeric, page_cursor.last_number IS NULL, page_cursor.last_text IS NULL) AS cursor_is_null
    FROM read_requests r
    JOIN {{validate_requests}} v USING (request_id)
    WHERE endpoint = 'list' AND request_status = 'ok'
), listed AS (
    SELECT request_id, page_size, descending, page_cursor, cursor_place, cursor_is_null,
        m.ccn, m.hospital_name, m.state, m.total_performance_score, m.ed_volume_category,
        CASE field WHEN 'total_performance_score' THEN m.total_performance_score
            WHEN 'ed_boarding_time_minutes' THEN m.ed_boarding_time_minutes END AS sort_number,
        CASE field WHEN 'ccn' THEN m.ccn WHEN 'hospital_name' THEN m.hospital_name
            WHEN 'state' THEN m.state END AS sort_text,
        sort_number IS NULL AND sort_text IS NULL AS is_null,
        (sort_number, sort_text, m.ccn) AS place
    FROM asked a
    JOIN {{hospital_mart}} m
        ON (a.state IS NULL OR upper(a.state) = m.state)
        AND (a.ed_volume_category IS NULL OR a.ed_volume_category = m.ed_volume_category)
        AND (a.synthetic_tier_label IS NULL OR a.synthetic_tier_label = m.synthetic_tier_label)
)
SELECT request_id,
    row_number() OVER (PARTITION BY request_id
        ORDER BY is_null, if(descending, NULL, place), if(descending, place, NULL) DESC)::INTEGER AS page_position,
    ccn, hospital_name, state, total_performance_score, ed_volume_category,
    count(*) OVER (PARTITION BY request_id) > page_size AS has_more
FROM listed
WHERE page_cursor IS NULL OR is_null > cursor_is_null
    OR (is_null = cursor_is_null AND if(descending, place < cursor_place, place > cursor_place))
QUALIFY page_position <= page_size
