-- Groups of rows equal in every column, with their copy count.
SELECT batch_id, line_no, record_id, CAST(count(*) AS BIGINT) AS copies
FROM assessments
GROUP BY record_id, batch_id, source_file, line_no, layout_id, site_id, ingested_at, visit_date, age, education_level, bmi, cognitive_test_score, country, gender, physical_activity_level, smoking_status, alcohol_consumption, diabetes, hypertension, cholesterol_level, family_history_of_alzheimers, depression_level, sleep_quality, dietary_habits, air_pollution_exposure, employment_status, marital_status, genetic_risk_factor__apoe__4_allele_, social_engagement_level, income_level, stress_levels, urban_vs_rural_living, alzheimers_diagnosis, clinician_note
HAVING count(*) >= 2
