-- Per intake file: rows, distinct lines, lines with an unparseable number,
-- positive lines and unlabelled lines.
WITH lines AS (
  SELECT batch_id, site_id, line_no, count(*) AS copies,
         max(CASE WHEN (age IS NOT NULL AND (CASE WHEN (regexp_full_match(trim(age, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(trim(age, ' '), '[+-]?(?i:inf|infinity)')) THEN TRY_CAST(trim(age, ' ') AS DOUBLE) END) IS NULL) OR (education_level IS NOT NULL AND (CASE WHEN (regexp_full_match(trim(education_level, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(trim(education_level, ' '), '[+-]?(?i:inf|infinity)')) THEN TRY_CAST(trim(education_level, ' ') AS DOUBLE) END) IS NULL) OR (bmi IS NOT NULL AND (CASE WHEN (regexp_full_match(trim(bmi, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(trim(bmi, ' '), '[+-]?(?i:inf|infinity)')) THEN TRY_CAST(trim(bmi, ' ') AS DOUBLE) END) IS NULL) OR (cognitive_test_score IS NOT NULL AND (CASE WHEN (regexp_full_match(trim(cognitive_test_score, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(trim(cognitive_test_score, ' '), '[+-]?(?i:inf|infinity)')) THEN TRY_CAST(trim(cognitive_test_score, ' ') AS DOUBLE) END) IS NULL) THEN 1 ELSE 0 END) AS bad,
         max(CASE WHEN alzheimers_diagnosis = 'Yes' THEN 1 ELSE 0 END) AS positive,
         max(CASE WHEN alzheimers_diagnosis IS NULL THEN 1 ELSE 0 END) AS unlabelled
  FROM assessments
  GROUP BY batch_id, site_id, line_no
)
SELECT batch_id, site_id,
       CAST(sum(copies) AS BIGINT) AS n_rows,
       CAST(count(*) AS BIGINT) AS n_lines,
       CAST(sum(bad) AS BIGINT) AS n_bad_number_lines,
       CAST(sum(positive) AS BIGINT) AS n_positive,
       CAST(sum(unlabelled) AS BIGINT) AS n_unlabelled
FROM lines
GROUP BY batch_id, site_id
