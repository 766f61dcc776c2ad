SELECT facility_id AS ccn, fiscal_year, trim(facility_name, ' ') AS hospital_name,
    trim(state, ' ') AS state, trim(city, ' ') AS city, trim(county, ' ') AS county,
    trim(zip_code, ' ') AS zip_code, clinical_outcomes_score, safety_score, person_community_score,
    efficiency_score, total_performance_score
FROM hospital_scores
