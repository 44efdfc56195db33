-- Train rows of the newest run's data version: intake rows up to that batch,
-- current line per record, stable split.
WITH chosen AS (
  SELECT data_version FROM runs ORDER BY start_time DESC, run_id LIMIT 1
),
visible AS (
  SELECT a.* FROM assessments a, chosen c WHERE a.batch_id <= coalesce(c.data_version, 0)
),
current AS (
  SELECT * FROM visible
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY batch_id DESC, line_no DESC) = 1
)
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
WHERE CASE WHEN CAST(('0x' || substr(md5('42:' || record_id), 1, 8)) AS UBIGINT) < CAST(0.2 AS DOUBLE) * 4294967296.0 THEN 'test' ELSE 'train' END = 'train'
