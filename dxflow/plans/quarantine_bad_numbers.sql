-- Present numeric cells that do not parse, with their raw text.
WITH lines AS (SELECT DISTINCT batch_id, line_no, record_id, age, education_level, bmi, cognitive_test_score FROM assessments),
cells AS (
  SELECT batch_id, line_no, record_id, 'age' AS "column", age AS raw_value FROM lines
  UNION ALL SELECT batch_id, line_no, record_id, 'education_level' AS "column", education_level AS raw_value FROM lines
  UNION ALL SELECT batch_id, line_no, record_id, 'bmi' AS "column", bmi AS raw_value FROM lines
  UNION ALL SELECT batch_id, line_no, record_id, 'cognitive_test_score' AS "column", cognitive_test_score AS raw_value FROM lines
)
SELECT batch_id, line_no, record_id, "column", raw_value
FROM cells
WHERE raw_value IS NOT NULL AND NOT (regexp_full_match(trim(raw_value, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(trim(raw_value, ' '), '[+-]?(?i:inf|infinity)'))
