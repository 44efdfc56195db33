-- Numeric text parsed to doubles, one row per distinct intake line.
SELECT batch_id, line_no,
       CASE WHEN (regexp_full_match(trim(age, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(trim(age, ' '), '[+-]?(?i:inf|infinity)')) THEN TRY_CAST(trim(age, ' ') AS DOUBLE) END AS age,
       CASE WHEN (regexp_full_match(trim(education_level, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(trim(education_level, ' '), '[+-]?(?i:inf|infinity)')) THEN TRY_CAST(trim(education_level, ' ') AS DOUBLE) END AS education_level,
       CASE WHEN (regexp_full_match(trim(bmi, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(trim(bmi, ' '), '[+-]?(?i:inf|infinity)')) THEN TRY_CAST(trim(bmi, ' ') AS DOUBLE) END AS bmi,
       CASE WHEN (regexp_full_match(trim(cognitive_test_score, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(trim(cognitive_test_score, ' '), '[+-]?(?i:inf|infinity)')) THEN TRY_CAST(trim(cognitive_test_score, ' ') AS DOUBLE) END AS cognitive_test_score
FROM (SELECT DISTINCT batch_id, line_no, age, education_level, bmi, cognitive_test_score FROM assessments)
