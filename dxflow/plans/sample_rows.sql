-- The 10 current records with the smallest md5('42:' || id), raw values as given.
WITH current AS (
  SELECT * FROM assessments
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY batch_id DESC, line_no DESC) = 1
)
SELECT record_id AS id, batch_id, line_no, age, education_level, bmi, cognitive_test_score, country, gender, physical_activity_level, smoking_status, alcohol_consumption, diabetes, hypertension, cholesterol_level, family_history_of_alzheimers, depression_level, sleep_quality, dietary_habits, air_pollution_exposure, employment_status, marital_status, genetic_risk_factor__apoe__4_allele_, social_engagement_level, income_level, stress_levels, urban_vs_rural_living, alzheimers_diagnosis
FROM current
ORDER BY md5('42:' || record_id), record_id
LIMIT 10
