WITH ed_readings AS {{standardize_readings}}
SELECT * FROM {{ed_summary}}
