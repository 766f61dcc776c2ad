SELECT facility_id AS ccn, trim(facility_name, ' ') AS hospital_name, trim(address, ' ') AS address,
    trim(city, ' ') AS city, trim(state, ' ') AS state, trim(zip_code, ' ') AS zip_code,
    trim(county, ' ') AS county, trim(telephone_number, ' ') AS telephone_number
FROM hospital_reference
