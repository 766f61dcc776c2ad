WITH coded AS (
    SELECT *, list_distinct([trim(piece, ' ') FOR piece IN split(footnote, ',') IF trim(piece, ' ') <> '']) AS codes
    FROM ed_readings
)
SELECT measure_id, footnote_code, count(*) AS readings, count(*) FILTER (NOT score_available) AS withheld,
    withheld / readings AS withheld_share, count(DISTINCT facility_id) AS hospitals
FROM (SELECT *, unnest(if(len(codes) > 0, codes, [NULL])) AS footnote_code FROM coded)
GROUP BY measure_id, footnote_code
