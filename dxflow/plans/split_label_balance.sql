-- Positive rate per split of the prepared rows.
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
sides AS (SELECT * FROM (VALUES ('train'), ('test')) AS t(split))
SELECT s.split, CAST(count(p.id) AS BIGINT) AS n_rows,
       CAST(count(p.id) FILTER (WHERE p.alzheimers_diagnosis = 1) AS BIGINT) AS n_positive,
       CASE WHEN count(p.id) = 0 THEN NULL
            ELSE CAST(count(p.id) FILTER (WHERE p.alzheimers_diagnosis = 1) AS DOUBLE) / count(p.id) END AS positive_rate
FROM sides s LEFT JOIN prepared p ON p.split = s.split
GROUP BY s.split
