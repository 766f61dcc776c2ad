SELECT md5(coalesce(h.ccn, s.ccn)) AS hospital_key, coalesce(h.ccn, s.ccn) AS ccn,
    coalesce(h.hospital_name, s.hospital_name) AS hospital_name, h.address,
    coalesce(h.city, s.city) AS city, coalesce(h.state, s.state) AS state,
    coalesce(h.zip_code, s.zip_code) AS zip_code, coalesce(h.county, s.county) AS county,
    s.ccn IS NOT NULL AS present_in_hvbp, h.ccn IS NOT NULL AS present_in_ed
FROM {{stage_hospitals}} h
FULL JOIN (
    SELECT * FROM {{stage_scores}} QUALIFY fiscal_year = max(fiscal_year) OVER (PARTITION BY ccn)
) s ON s.ccn = h.ccn
