-- Train rows with lifestyle answers looked up and the lifestyle score added.
WITH current AS (
  SELECT * FROM assessments
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY batch_id DESC, line_no DESC) = 1
),
prepared_base AS (
  SELECT record_id AS id,
         country,
         gender,
         physical_activity_level,
         smoking_status,
         alcohol_consumption,
         diabetes,
         hypertension,
         cholesterol_level,
         family_history_of_alzheimers,
         depression_level,
         sleep_quality,
         dietary_habits,
         air_pollution_exposure,
         employment_status,
         marital_status,
         genetic_risk_factor__apoe__4_allele_,
         social_engagement_level,
         income_level,
         stress_levels,
         urban_vs_rural_living,
         CASE WHEN (regexp_full_match(trim(age, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(trim(age, ' '), '[+-]?(?i:inf|infinity)')) THEN TRY_CAST(trim(age, ' ') AS DOUBLE) END AS age,
         CASE WHEN (regexp_full_match(trim(education_level, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(trim(education_level, ' '), '[+-]?(?i:inf|infinity)')) THEN TRY_CAST(trim(education_level, ' ') AS DOUBLE) END AS education_level,
         CASE WHEN (regexp_full_match(trim(bmi, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(trim(bmi, ' '), '[+-]?(?i:inf|infinity)')) THEN TRY_CAST(trim(bmi, ' ') AS DOUBLE) END AS bmi,
         CASE WHEN (regexp_full_match(trim(cognitive_test_score, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(trim(cognitive_test_score, ' '), '[+-]?(?i:inf|infinity)')) THEN TRY_CAST(trim(cognitive_test_score, ' ') AS DOUBLE) END AS cognitive_test_score,
         CAST(CASE WHEN alzheimers_diagnosis = 'Yes' THEN 1 ELSE 0 END AS BIGINT) AS alzheimers_diagnosis
  FROM current
),
ids AS (SELECT id FROM prepared_base),
ranked AS (
  SELECT id, row_number() OVER (ORDER BY md5('42:' || id), id) AS r, count(*) OVER () AS n FROM ids
),
splits AS (
  SELECT id, CASE WHEN r <= ceil(n * CAST(0.2 AS DOUBLE)) THEN 'test' ELSE 'train' END AS split FROM ranked
),
prepared AS (SELECT p.*, s.split FROM prepared_base p JOIN splits s ON p.id = s.id),
features AS (SELECT record_id AS id, smoking_status, alcohol_consumption, diabetes, updated_at
  FROM lifestyle_updates
  WHERE record_id IS NOT NULL AND TRUE
  QUALIFY row_number() OVER (
    PARTITION BY record_id
    ORDER BY updated_at DESC NULLS LAST, received_at DESC NULLS LAST,
             smoking_status ASC NULLS FIRST, alcohol_consumption ASC NULLS FIRST, diabetes ASC NULLS FIRST) = 1)
SELECT p.id, p.country, p.gender, p.physical_activity_level, f.smoking_status, f.alcohol_consumption, f.diabetes, p.hypertension, p.cholesterol_level, p.family_history_of_alzheimers, p.depression_level, p.sleep_quality, p.dietary_habits, p.air_pollution_exposure, p.employment_status, p.marital_status, p.genetic_risk_factor__apoe__4_allele_, p.social_engagement_level, p.income_level, p.stress_levels, p.urban_vs_rural_living, p.age, p.education_level, p.bmi, p.cognitive_test_score, p.alzheimers_diagnosis,
       CAST(CASE p.physical_activity_level WHEN 'Low' THEN 0 WHEN 'Medium' THEN 5 WHEN 'High' THEN 10 ELSE 5 END AS INTEGER)
         AS healthy_lifestyle_score
FROM prepared p LEFT JOIN features f ON f.id = p.id
WHERE p.split = 'train'
