-- The cleaned hospital attributes of every emergency row with an id and a measure.
SELECT line_id, submitted_utc AS submitted_at, padded_id AS facility_id,
    trim(nullif(facility_name, ''), ' ') AS facility_name,
    nullif(address, '') AS address,
    nullif(city_town, '') AS city,
    upper(trim(nullif(state, ''), ' ')) AS state,
    lpad(trim(nullif(zip_code, ''), ' '), 5, '0') AS zip_code,
    coalesce(nullif(county_parish, ''), 'UNKNOWN') AS county,
    coalesce(nullif(telephone_number, ''), 'UNKNOWN') AS telephone_number
FROM {{care_lines}}
WHERE is_ed AND measure_id <> '' AND padded_id IS NOT NULL
