"""Explicit schemas for the input tables and header mappings for the source CSV files.

Schemas are never inferred, because an ID such as 010001 would be read as the number 10001.
"""

# Maps each CSV header to its column in the care export.
CARE_HEADERS = {
    "Facility ID": "facility_id",
    "Facility Name": "facility_name",
    "Address": "address",
    "City/Town": "city_town",
    "State": "state",
    "ZIP Code": "zip_code",
    "County/Parish": "county_parish",
    "Telephone Number": "telephone_number",
    "Condition": "condition_name",
    "Measure ID": "measure_id",
    "Measure Name": "measure_name",
    "Score": "score",
    "Sample": "sample_size",
    "Footnote": "footnote",
    "Start Date": "start_date",
    "End Date": "end_date",
}

INPUT_SCHEMAS = {
    "care_export": """
        line_id bigint, submitted_at timestamp, facility_id string, facility_name string,
        address string, city_town string, state string, zip_code string, county_parish string,
        telephone_number string, condition_name string, measure_id string, measure_name string,
        score string, sample_size string, footnote string, start_date string, end_date string""",
    "score_export": """
        line_id bigint, submitted_at timestamp, fiscal_year string, facility_id string,
        facility_name string, address string, city_town string, state string, zip_code string,
        county_parish string,
        weighted_normalized_clinical_outcomes_domain_score string,
        weighted_safety_domain_score string,
        weighted_person_and_community_engagement_domain_score string,
        weighted_efficiency_and_cost_reduction_domain_score string,
        total_performance_score string""",
    "export_files": """
        file_id bigint, received_at timestamp, source_name string, file_name string,
        content string""",
    "payment_factors": """
        notice_id bigint, published_at timestamp, facility_id string, fiscal_year int,
        adjustment_factor double""",
    "read_requests": """
        request_id bigint, requested_at timestamp, endpoint string, ccn string, state string,
        ed_volume_category string, synthetic_tier_label string, sort_by string, row_limit int,
        page_cursor struct<sort_by: string, last_text: string, last_number: double,
                           last_ccn: string>""",
    "hospital_reference": """
        facility_id string, facility_name string, address string, city string, state string,
        zip_code string, county string, telephone_number string""",
    "ed_readings": """
        facility_id string, measure_id string, measure_name string, start_date date,
        end_date date, score_numeric double, score_raw string, score_available boolean,
        sample_size string, footnote string""",
    "hospital_scores": """
        facility_id string, fiscal_year int, facility_name string, address string, city string,
        state string, zip_code string, county string, clinical_outcomes_score double,
        safety_score double, person_community_score double, efficiency_score double,
        total_performance_score double""",
    "measure_reference": """
        measure_id string, measure_name string, source string, domain string, direction string,
        unit string""",
    "fiscal_period_reference": """
        fiscal_year int, domain string, performance_start date, performance_end date,
        lag_years int, lag_note string""",
    "adjustment_tier_reference": "min_score double, tier_label string, adjustment_rate double",
}
