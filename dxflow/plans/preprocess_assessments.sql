-- Every intake row cleaned: positional id, categoricals as given, numerics
-- parsed (double, since the numeric columns carry missing values), label 0/1.
SELECT CAST(row_number() OVER (ORDER BY batch_id, line_no) - 1 AS VARCHAR) AS id,
       country, gender, physical_activity_level, smoking_status, alcohol_consumption, diabetes, hypertension, cholesterol_level, family_history_of_alzheimers, depression_level, sleep_quality, dietary_habits, air_pollution_exposure, employment_status, marital_status, genetic_risk_factor__apoe__4_allele_, social_engagement_level, income_level, stress_levels, urban_vs_rural_living,
       CASE WHEN (regexp_full_match(trim(age, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(trim(age, ' '), '[+-]?(?i:inf|infinity)')) THEN TRY_CAST(trim(age, ' ') AS DOUBLE) END AS age,
       CASE WHEN (regexp_full_match(trim(education_level, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(trim(education_level, ' '), '[+-]?(?i:inf|infinity)')) THEN TRY_CAST(trim(education_level, ' ') AS DOUBLE) END AS education_level,
       CASE WHEN (regexp_full_match(trim(bmi, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(trim(bmi, ' '), '[+-]?(?i:inf|infinity)')) THEN TRY_CAST(trim(bmi, ' ') AS DOUBLE) END AS bmi,
       CASE WHEN (regexp_full_match(trim(cognitive_test_score, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(trim(cognitive_test_score, ' '), '[+-]?(?i:inf|infinity)')) THEN TRY_CAST(trim(cognitive_test_score, ' ') AS DOUBLE) END AS cognitive_test_score,
       CAST(CASE WHEN alzheimers_diagnosis = 'Yes' THEN 1 ELSE 0 END AS BIGINT) AS alzheimers_diagnosis
FROM assessments
