-- Per site: distinct intake lines and the share with an unparseable number,
-- a missing label, a label other than exactly 'Yes' or 'No', and a visit
-- more than 30 days (UTC dates) before ingestion.
WITH lines AS (
  SELECT site_id, batch_id, line_no,
         max(CASE WHEN (age IS NOT NULL AND (CASE WHEN (regexp_full_match(trim(age, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(trim(age, ' '), '[+-]?(?i:inf|infinity)')) THEN TRY_CAST(trim(age, ' ') AS DOUBLE) END) IS NULL) OR (education_level IS NOT NULL AND (CASE WHEN (regexp_full_match(trim(education_level, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(trim(education_level, ' '), '[+-]?(?i:inf|infinity)')) THEN TRY_CAST(trim(education_level, ' ') AS DOUBLE) END) IS NULL) OR (bmi IS NOT NULL AND (CASE WHEN (regexp_full_match(trim(bmi, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(trim(bmi, ' '), '[+-]?(?i:inf|infinity)')) THEN TRY_CAST(trim(bmi, ' ') AS DOUBLE) END) IS NULL) OR (cognitive_test_score IS NOT NULL AND (CASE WHEN (regexp_full_match(trim(cognitive_test_score, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(trim(cognitive_test_score, ' '), '[+-]?(?i:inf|infinity)')) THEN TRY_CAST(trim(cognitive_test_score, ' ') AS DOUBLE) END) IS NULL) THEN 1 ELSE 0 END) AS bad_number,
         max(CASE WHEN alzheimers_diagnosis IS NULL THEN 1 ELSE 0 END) AS unlabelled,
         max(CASE WHEN alzheimers_diagnosis IS NOT NULL AND alzheimers_diagnosis NOT IN ('Yes', 'No') THEN 1 ELSE 0 END) AS odd_label,
         max(CASE WHEN date_diff('day', visit_date, CAST(timezone('UTC', ingested_at) AS DATE)) > 30 THEN 1 ELSE 0 END) AS late
  FROM assessments
  GROUP BY site_id, batch_id, line_no
)
SELECT site_id, CAST(count(*) AS BIGINT) AS n_lines,
       sum(bad_number) / count(*) AS bad_number_share,
       sum(unlabelled) / count(*) AS unlabelled_share,
       sum(odd_label) / count(*) AS odd_label_share,
       sum(late) / count(*) AS late_share
FROM lines
GROUP BY site_id
