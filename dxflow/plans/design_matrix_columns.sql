-- Design columns: one-hot blocks in configured order, then the numerics.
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
fitting AS (
  SELECT * FROM prepared
  WHERE split = 'train' AND age IS NOT NULL AND education_level IS NOT NULL AND bmi IS NOT NULL AND cognitive_test_score IS NOT NULL
),
cells AS (
  
SELECT 'country' AS col, country AS value FROM fitting  UNION ALL SELECT 'gender' AS col, gender AS value FROM fitting  UNION ALL SELECT 'physical_activity_level' AS col, physical_activity_level AS value FROM fitting  UNION ALL SELECT 'smoking_status' AS col, smoking_status AS value FROM fitting  UNION ALL SELECT 'alcohol_consumption' AS col, alcohol_consumption AS value FROM fitting  UNION ALL SELECT 'diabetes' AS col, diabetes AS value FROM fitting  UNION ALL SELECT 'hypertension' AS col, hypertension AS value FROM fitting  UNION ALL SELECT 'cholesterol_level' AS col, cholesterol_level AS value FROM fitting  UNION ALL SELECT 'family_history_of_alzheimers' AS col, family_history_of_alzheimers AS value FROM fitting  UNION ALL SELECT 'depression_level' AS col, depression_level AS value FROM fitting  UNION ALL SELECT 'sleep_quality' AS col, sleep_quality AS value FROM fitting  UNION ALL SELECT 'dietary_habits' AS col, dietary_habits AS value FROM fitting  UNION ALL SELECT 'air_pollution_exposure' AS col, air_pollution_exposure AS value FROM fitting  UNION ALL SELECT 'employment_status' AS col, employment_status AS value FROM fitting  UNION ALL SELECT 'marital_status' AS col, marital_status AS value FROM fitting  UNION ALL SELECT 'genetic_risk_factor__apoe__4_allele_' AS col, genetic_risk_factor__apoe__4_allele_ AS value FROM fitting  UNION ALL SELECT 'social_engagement_level' AS col, social_engagement_level AS value FROM fitting  UNION ALL SELECT 'income_level' AS col, income_level AS value FROM fitting  UNION ALL SELECT 'stress_levels' AS col, stress_levels AS value FROM fitting  UNION ALL SELECT 'urban_vs_rural_living' AS col, urban_vs_rural_living AS value FROM fitting
),
vocab AS (
  SELECT col, value,
         CAST(row_number() OVER (PARTITION BY col ORDER BY value ASC NULLS LAST) - 1 AS INTEGER) AS position
  FROM (SELECT DISTINCT col, value FROM cells)
),
sizes AS (
  SELECT col, CASE col WHEN 'country' THEN 0 WHEN 'gender' THEN 1 WHEN 'physical_activity_level' THEN 2 WHEN 'smoking_status' THEN 3 WHEN 'alcohol_consumption' THEN 4 WHEN 'diabetes' THEN 5 WHEN 'hypertension' THEN 6 WHEN 'cholesterol_level' THEN 7 WHEN 'family_history_of_alzheimers' THEN 8 WHEN 'depression_level' THEN 9 WHEN 'sleep_quality' THEN 10 WHEN 'dietary_habits' THEN 11 WHEN 'air_pollution_exposure' THEN 12 WHEN 'employment_status' THEN 13 WHEN 'marital_status' THEN 14 WHEN 'genetic_risk_factor__apoe__4_allele_' THEN 15 WHEN 'social_engagement_level' THEN 16 WHEN 'income_level' THEN 17 WHEN 'stress_levels' THEN 18 WHEN 'urban_vs_rural_living' THEN 19 END AS ord, count(*) AS k FROM vocab GROUP BY col
),
offsets AS (
  SELECT col, ord, k, coalesce(sum(k) OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
  FROM sizes
),
total AS (SELECT sum(k) AS width FROM sizes)
SELECT CAST(o.start + v.position AS INTEGER) AS position,
       'cat__' || v.col || '_' || coalesce(v.value, 'nan') AS name
FROM vocab v JOIN offsets o ON o.col = v.col
UNION ALL
SELECT CAST((SELECT width FROM total) + i AS INTEGER), 'remainder__' || c
FROM (VALUES (0, 'age'), (1, 'education_level'), (2, 'bmi'), (3, 'cognitive_test_score')) AS t(i, c)
