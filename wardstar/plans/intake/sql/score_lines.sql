-- Every row of the score export, typed, with the rules that it breaks.
WITH cleaned AS (
    SELECT line_id, make_timestamp(epoch_us(submitted_at)) AS submitted_at, address,
        total_performance_score AS total_raw,
        [CASE WHEN t NOT IN ('', 'N/A', 'NA', 'NULL') THEN t END
            FOR t IN [trim(raw, ' ' || chr(9) || chr(10) || chr(13)) FOR raw IN [
                facility_id, facility_name, city_town, state, zip_code, county_parish, fiscal_year,
                weighted_normalized_clinical_outcomes_domain_score,
                weighted_safety_domain_score,
                weighted_person_and_community_engagement_domain_score,
                weighted_efficiency_and_cost_reduction_domain_score,
                total_performance_score]]] AS texts
    FROM score_export
), parsed AS (
    SELECT *,
        [CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END
            FOR t IN texts[7:]] AS numbers
    FROM cleaned
), typed AS (
    SELECT line_id, submitted_at, total_raw,
        CASE WHEN numbers[1] = floor(numbers[1]) THEN try_cast(numbers[1] AS INTEGER) END AS fiscal_year,
        repeat('0', 6 - length(texts[1])) || texts[1] AS facility_id,
        texts[2] AS facility_name, address, texts[3] AS city, texts[4] AS state,
        texts[5] AS zip_code, texts[6] AS county,
        numbers[2] AS clinical_outcomes_score, numbers[3] AS safety_score,
        numbers[4] AS person_community_score, numbers[5] AS efficiency_score,
        numbers[6] AS total_performance_score
    FROM parsed
)
SELECT *, [rule_name FOR rule_name IN [
    CASE WHEN facility_id IS NULL THEN 'null_id' END,
    CASE WHEN fiscal_year IS NULL THEN 'null_year' END,
    CASE WHEN total_performance_score IS NULL THEN 'null_total' END,
    CASE WHEN total_performance_score < 0 OR total_performance_score > 100 THEN 'total_range' END,
    CASE WHEN clinical_outcomes_score < 0 OR safety_score < 0 OR person_community_score < 0
        OR efficiency_score < 0 THEN 'domain_range' END] IF rule_name IS NOT NULL] AS broken_rules
FROM typed
