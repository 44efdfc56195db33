-- Records with two or more distinct lines, and the data columns whose text
-- differs between the first and the last line.
WITH lines AS (
  SELECT DISTINCT record_id, batch_id, line_no, CAST(age AS VARCHAR) AS age, CAST(education_level AS VARCHAR) AS education_level, CAST(bmi AS VARCHAR) AS bmi, CAST(cognitive_test_score AS VARCHAR) AS cognitive_test_score, CAST(country AS VARCHAR) AS country, CAST(gender AS VARCHAR) AS gender, CAST(physical_activity_level AS VARCHAR) AS physical_activity_level, CAST(smoking_status AS VARCHAR) AS smoking_status, CAST(alcohol_consumption AS VARCHAR) AS alcohol_consumption, CAST(diabetes AS VARCHAR) AS diabetes, CAST(hypertension AS VARCHAR) AS hypertension, CAST(cholesterol_level AS VARCHAR) AS cholesterol_level, CAST(family_history_of_alzheimers AS VARCHAR) AS family_history_of_alzheimers, CAST(depression_level AS VARCHAR) AS depression_level, CAST(sleep_quality AS VARCHAR) AS sleep_quality, CAST(dietary_habits AS VARCHAR) AS dietary_habits, CAST(air_pollution_exposure AS VARCHAR) AS air_pollution_exposure, CAST(employment_status AS VARCHAR) AS employment_status, CAST(marital_status AS VARCHAR) AS marital_status, CAST(genetic_risk_factor__apoe__4_allele_ AS VARCHAR) AS genetic_risk_factor__apoe__4_allele_, CAST(social_engagement_level AS VARCHAR) AS social_engagement_level, CAST(income_level AS VARCHAR) AS income_level, CAST(stress_levels AS VARCHAR) AS stress_levels, CAST(urban_vs_rural_living AS VARCHAR) AS urban_vs_rural_living, CAST(alzheimers_diagnosis AS VARCHAR) AS alzheimers_diagnosis, CAST(clinician_note AS VARCHAR) AS clinician_note, CAST(visit_date AS VARCHAR) AS visit_date
  FROM assessments
),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY record_id ORDER BY batch_id NULLS FIRST, line_no NULLS FIRST) AS r_first,
         row_number() OVER (PARTITION BY record_id ORDER BY batch_id DESC, line_no DESC) AS r_last,
         count(*) OVER (PARTITION BY record_id) AS n
  FROM lines
)
SELECT f.record_id, CAST(f.n AS BIGINT) AS n_versions, f.batch_id AS first_batch_id, l.batch_id AS last_batch_id,
       list_filter([
         CASE WHEN f.age IS DISTINCT FROM l.age THEN 'age' END,
         CASE WHEN f.air_pollution_exposure IS DISTINCT FROM l.air_pollution_exposure THEN 'air_pollution_exposure' END,
         CASE WHEN f.alcohol_consumption IS DISTINCT FROM l.alcohol_consumption THEN 'alcohol_consumption' END,
         CASE WHEN f.alzheimers_diagnosis IS DISTINCT FROM l.alzheimers_diagnosis THEN 'alzheimers_diagnosis' END,
         CASE WHEN f.bmi IS DISTINCT FROM l.bmi THEN 'bmi' END,
         CASE WHEN f.cholesterol_level IS DISTINCT FROM l.cholesterol_level THEN 'cholesterol_level' END,
         CASE WHEN f.clinician_note IS DISTINCT FROM l.clinician_note THEN 'clinician_note' END,
         CASE WHEN f.cognitive_test_score IS DISTINCT FROM l.cognitive_test_score THEN 'cognitive_test_score' END,
         CASE WHEN f.country IS DISTINCT FROM l.country THEN 'country' END,
         CASE WHEN f.depression_level IS DISTINCT FROM l.depression_level THEN 'depression_level' END,
         CASE WHEN f.diabetes IS DISTINCT FROM l.diabetes THEN 'diabetes' END,
         CASE WHEN f.dietary_habits IS DISTINCT FROM l.dietary_habits THEN 'dietary_habits' END,
         CASE WHEN f.education_level IS DISTINCT FROM l.education_level THEN 'education_level' END,
         CASE WHEN f.employment_status IS DISTINCT FROM l.employment_status THEN 'employment_status' END,
         CASE WHEN f.family_history_of_alzheimers IS DISTINCT FROM l.family_history_of_alzheimers THEN 'family_history_of_alzheimers' END,
         CASE WHEN f.gender IS DISTINCT FROM l.gender THEN 'gender' END,
         CASE WHEN f.genetic_risk_factor__apoe__4_allele_ IS DISTINCT FROM l.genetic_risk_factor__apoe__4_allele_ THEN 'genetic_risk_factor__apoe__4_allele_' END,
         CASE WHEN f.hypertension IS DISTINCT FROM l.hypertension THEN 'hypertension' END,
         CASE WHEN f.income_level IS DISTINCT FROM l.income_level THEN 'income_level' END,
         CASE WHEN f.marital_status IS DISTINCT FROM l.marital_status THEN 'marital_status' END,
         CASE WHEN f.physical_activity_level IS DISTINCT FROM l.physical_activity_level THEN 'physical_activity_level' END,
         CASE WHEN f.sleep_quality IS DISTINCT FROM l.sleep_quality THEN 'sleep_quality' END,
         CASE WHEN f.smoking_status IS DISTINCT FROM l.smoking_status THEN 'smoking_status' END,
         CASE WHEN f.social_engagement_level IS DISTINCT FROM l.social_engagement_level THEN 'social_engagement_level' END,
         CASE WHEN f.stress_levels IS DISTINCT FROM l.stress_levels THEN 'stress_levels' END,
         CASE WHEN f.urban_vs_rural_living IS DISTINCT FROM l.urban_vs_rural_living THEN 'urban_vs_rural_living' END,
         CASE WHEN f.visit_date IS DISTINCT FROM l.visit_date THEN 'visit_date' END
       ], lambda x: x IS NOT NULL) AS changed_columns
FROM ranked f JOIN ranked l ON f.record_id = l.record_id
WHERE f.r_first = 1 AND l.r_last = 1 AND f.n >= 2
