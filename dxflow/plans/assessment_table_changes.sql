-- Changes of the current-records table between v1 (last batch in the first
-- half of the batch-id range) and v2 (the last batch).
WITH bounds AS (
  SELECT max(batch_id) AS v2, (min(batch_id) + max(batch_id)) // 2 AS mid FROM assessments
),
versions AS (
  SELECT (SELECT max(batch_id) FROM assessments WHERE batch_id <= (SELECT mid FROM bounds)) AS v1,
         (SELECT v2 FROM bounds) AS v2
),
s1 AS (
  SELECT record_id, batch_id, line_no, CAST(age AS VARCHAR) AS age, CAST(education_level AS VARCHAR) AS education_level, CAST(bmi AS VARCHAR) AS bmi, CAST(cognitive_test_score AS VARCHAR) AS cognitive_test_score, CAST(country AS VARCHAR) AS country, CAST(gender AS VARCHAR) AS gender, CAST(physical_activity_level AS VARCHAR) AS physical_activity_level, CAST(smoking_status AS VARCHAR) AS smoking_status, CAST(alcohol_consumption AS VARCHAR) AS alcohol_consumption, CAST(diabetes AS VARCHAR) AS diabetes, CAST(hypertension AS VARCHAR) AS hypertension, CAST(cholesterol_level AS VARCHAR) AS cholesterol_level, CAST(family_history_of_alzheimers AS VARCHAR) AS family_history_of_alzheimers, CAST(depression_level AS VARCHAR) AS depression_level, CAST(sleep_quality AS VARCHAR) AS sleep_quality, CAST(dietary_habits AS VARCHAR) AS dietary_habits, CAST(air_pollution_exposure AS VARCHAR) AS air_pollution_exposure, CAST(employment_status AS VARCHAR) AS employment_status, CAST(marital_status AS VARCHAR) AS marital_status, CAST(genetic_risk_factor__apoe__4_allele_ AS VARCHAR) AS genetic_risk_factor__apoe__4_allele_, CAST(social_engagement_level AS VARCHAR) AS social_engagement_level, CAST(income_level AS VARCHAR) AS income_level, CAST(stress_levels AS VARCHAR) AS stress_levels, CAST(urban_vs_rural_living AS VARCHAR) AS urban_vs_rural_living, CAST(alzheimers_diagnosis AS VARCHAR) AS alzheimers_diagnosis, CAST(clinician_note AS VARCHAR) AS clinician_note, CAST(visit_date AS VARCHAR) AS visit_date FROM assessments
  WHERE batch_id <= (SELECT v1 FROM versions)
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY batch_id DESC, line_no DESC) = 1
),
s2 AS (
  SELECT record_id, batch_id, line_no, CAST(age AS VARCHAR) AS age, CAST(education_level AS VARCHAR) AS education_level, CAST(bmi AS VARCHAR) AS bmi, CAST(cognitive_test_score AS VARCHAR) AS cognitive_test_score, CAST(country AS VARCHAR) AS country, CAST(gender AS VARCHAR) AS gender, CAST(physical_activity_level AS VARCHAR) AS physical_activity_level, CAST(smoking_status AS VARCHAR) AS smoking_status, CAST(alcohol_consumption AS VARCHAR) AS alcohol_consumption, CAST(diabetes AS VARCHAR) AS diabetes, CAST(hypertension AS VARCHAR) AS hypertension, CAST(cholesterol_level AS VARCHAR) AS cholesterol_level, CAST(family_history_of_alzheimers AS VARCHAR) AS family_history_of_alzheimers, CAST(depression_level AS VARCHAR) AS depression_level, CAST(sleep_quality AS VARCHAR) AS sleep_quality, CAST(dietary_habits AS VARCHAR) AS dietary_habits, CAST(air_pollution_exposure AS VARCHAR) AS air_pollution_exposure, CAST(employment_status AS VARCHAR) AS employment_status, CAST(marital_status AS VARCHAR) AS marital_status, CAST(genetic_risk_factor__apoe__4_allele_ AS VARCHAR) AS genetic_risk_factor__apoe__4_allele_, CAST(social_engagement_level AS VARCHAR) AS social_engagement_level, CAST(income_level AS VARCHAR) AS income_level, CAST(stress_levels AS VARCHAR) AS stress_levels, CAST(urban_vs_rural_living AS VARCHAR) AS urban_vs_rural_living, CAST(alzheimers_diagnosis AS VARCHAR) AS alzheimers_diagnosis, CAST(clinician_note AS VARCHAR) AS clinician_note, CAST(visit_date AS VARCHAR) AS visit_date FROM assessments
  WHERE batch_id <= (SELECT v2 FROM versions)
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY batch_id DESC, line_no DESC) = 1
)
SELECT b.record_id, 'insert' AS change_type, b.batch_id, b.line_no
FROM s2 b LEFT JOIN s1 a ON a.record_id = b.record_id WHERE a.record_id IS NULL
UNION ALL
SELECT a.record_id, 'delete', a.batch_id, a.line_no
FROM s1 a LEFT JOIN s2 b ON a.record_id = b.record_id WHERE b.record_id IS NULL
UNION ALL
SELECT a.record_id, 'update_preimage', a.batch_id, a.line_no
FROM s1 a JOIN s2 b ON a.record_id = b.record_id WHERE a.age IS DISTINCT FROM b.age OR a.education_level IS DISTINCT FROM b.education_level OR a.bmi IS DISTINCT FROM b.bmi OR a.cognitive_test_score IS DISTINCT FROM b.cognitive_test_score OR a.country IS DISTINCT FROM b.country OR a.gender IS DISTINCT FROM b.gender OR a.physical_activity_level IS DISTINCT FROM b.physical_activity_level OR a.smoking_status IS DISTINCT FROM b.smoking_status OR a.alcohol_consumption IS DISTINCT FROM b.alcohol_consumption OR a.diabetes IS DISTINCT FROM b.diabetes OR a.hypertension IS DISTINCT FROM b.hypertension OR a.cholesterol_level IS DISTINCT FROM b.cholesterol_level OR a.family_history_of_alzheimers IS DISTINCT FROM b.family_history_of_alzheimers OR a.depression_level IS DISTINCT FROM b.depression_level OR a.sleep_quality IS DISTINCT FROM b.sleep_quality OR a.dietary_habits IS DISTINCT FROM b.dietary_habits OR a.air_pollution_exposure IS DISTINCT FROM b.air_pollution_exposure OR a.employment_status IS DISTINCT FROM b.employment_status OR a.marital_status IS DISTINCT FROM b.marital_status OR a.genetic_risk_factor__apoe__4_allele_ IS DISTINCT FROM b.genetic_risk_factor__apoe__4_allele_ OR a.social_engagement_level IS DISTINCT FROM b.social_engagement_level OR a.income_level IS DISTINCT FROM b.income_level OR a.stress_levels IS DISTINCT FROM b.stress_levels OR a.urban_vs_rural_living IS DISTINCT FROM b.urban_vs_rural_living OR a.alzheimers_diagnosis IS DISTINCT FROM b.alzheimers_diagnosis OR a.clinician_note IS DISTINCT FROM b.clinician_note OR a.visit_date IS DISTINCT FROM b.visit_date
UNION ALL
SELECT b.record_id, 'update_postimage', b.batch_id, b.line_no
FROM s1 a JOIN s2 b ON a.record_id = b.record_id WHERE a.age IS DISTINCT FROM b.age OR a.education_level IS DISTINCT FROM b.education_level OR a.bmi IS DISTINCT FROM b.bmi OR a.cognitive_test_score IS DISTINCT FROM b.cognitive_test_score OR a.country IS DISTINCT FROM b.country OR a.gender IS DISTINCT FROM b.gender OR a.physical_activity_level IS DISTINCT FROM b.physical_activity_level OR a.smoking_status IS DISTINCT FROM b.smoking_status OR a.alcohol_consumption IS DISTINCT FROM b.alcohol_consumption OR a.diabetes IS DISTINCT FROM b.diabetes OR a.hypertension IS DISTINCT FROM b.hypertension OR a.cholesterol_level IS DISTINCT FROM b.cholesterol_level OR a.family_history_of_alzheimers IS DISTINCT FROM b.family_history_of_alzheimers OR a.depression_level IS DISTINCT FROM b.depression_level OR a.sleep_quality IS DISTINCT FROM b.sleep_quality OR a.dietary_habits IS DISTINCT FROM b.dietary_habits OR a.air_pollution_exposure IS DISTINCT FROM b.air_pollution_exposure OR a.employment_status IS DISTINCT FROM b.employment_status OR a.marital_status IS DISTINCT FROM b.marital_status OR a.genetic_risk_factor__apoe__4_allele_ IS DISTINCT FROM b.genetic_risk_factor__apoe__4_allele_ OR a.social_engagement_level IS DISTINCT FROM b.social_engagement_level OR a.income_level IS DISTINCT FROM b.income_level OR a.stress_levels IS DISTINCT FROM b.stress_levels OR a.urban_vs_rural_living IS DISTINCT FROM b.urban_vs_rural_living OR a.alzheimers_diagnosis IS DISTINCT FROM b.alzheimers_diagnosis OR a.clinician_note IS DISTINCT FROM b.clinician_note OR a.visit_date IS DISTINCT FROM b.visit_date
