SELECT facility_id,
    nullif(facility_name, '') AS facility_name,
    nullif(address, '') AS address,
    nullif(city_town, '') AS city_town,
    nullif(state, '') AS state,
    nullif(zip_code, '') AS zip_code,
    nullif(county_parish, '') AS county_parish,
    nullif(telephone_number, '') AS telephone_number,
    count(*) OVER (PARTITION BY facility_id) AS measure_rows
FROM care_export
WHERE condition_name = 'Emergency Department' AND facility_id <> '' AND measure_id <> ''
QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY submitted_at DESC, line_id DESC) = 1
