-- Load type and missing count of each numeric feature, over all rows.
SELECT 'age' AS "column",
       CASE WHEN coalesce(bool_and(coalesce(regexp_full_match(trim(age, ' '), '[+-]?[0-9]+'), false)), true)
            THEN 'long' ELSE 'double' END AS type,
       CAST(count(*) FILTER (WHERE (CASE WHEN (regexp_full_match(trim(age, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(trim(age, ' '), '[+-]?(?i:inf|infinity)')) THEN TRY_CAST(trim(age, ' ') AS DOUBLE) END) IS NULL) AS BIGINT) AS n_missing
FROM assessments
UNION ALL
SELECT 'education_level' AS "column",
       CASE WHEN coalesce(bool_and(coalesce(regexp_full_match(trim(education_level, ' '), '[+-]?[0-9]+'), false)), true)
            THEN 'long' ELSE 'double' END AS type,
       CAST(count(*) FILTER (WHERE (CASE WHEN (regexp_full_match(trim(education_level, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(trim(education_level, ' '), '[+-]?(?i:inf|infinity)')) THEN TRY_CAST(trim(education_level, ' ') AS DOUBLE) END) IS NULL) AS BIGINT) AS n_missing
FROM assessments
UNION ALL
SELECT 'bmi' AS "column",
       CASE WHEN coalesce(bool_and(coalesce(regexp_full_match(trim(bmi, ' '), '[+-]?[0-9]+'), false)), true)
            THEN 'long' ELSE 'double' END AS type,
       CAST(count(*) FILTER (WHERE (CASE WHEN (regexp_full_match(trim(bmi, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(trim(bmi, ' '), '[+-]?(?i:inf|infinity)')) THEN TRY_CAST(trim(bmi, ' ') AS DOUBLE) END) IS NULL) AS BIGINT) AS n_missing
FROM assessments
UNION ALL
SELECT 'cognitive_test_score' AS "column",
       CASE WHEN coalesce(bool_and(coalesce(regexp_full_match(trim(cognitive_test_score, ' '), '[+-]?[0-9]+'), false)), true)
            THEN 'long' ELSE 'double' END AS type,
       CAST(count(*) FILTER (WHERE (CASE WHEN (regexp_full_match(trim(cognitive_test_score, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(trim(cognitive_test_score, ' '), '[+-]?(?i:inf|infinity)')) THEN TRY_CAST(trim(cognitive_test_score, ' ') AS DOUBLE) END) IS NULL) AS BIGINT) AS n_missing
FROM assessments
