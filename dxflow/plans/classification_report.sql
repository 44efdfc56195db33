-- Per-class, accuracy and averaged metrics of the stand-in rule.
WITH current AS (
  SELECT * FROM assessments
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY batch_id DESC, line_no DESC) = 1
),
scored AS (
  SELECT country,
         CAST(CASE WHEN alzheimers_diagnosis = 'Yes' THEN 1 ELSE 0 END AS BIGINT) AS label,
         CAST(coalesce((CASE WHEN (regexp_full_match(trim(cognitive_test_score, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(trim(cognitive_test_score, ' '), '[+-]?(?i:inf|infinity)')) THEN TRY_CAST(trim(cognitive_test_score, ' ') AS DOUBLE) END) < 60, false) AS BIGINT) AS prediction
  FROM current
),
classes AS (SELECT label AS k FROM scored UNION SELECT prediction FROM scored),
per_class AS (
  SELECT k,
         (SELECT count(*) FROM scored WHERE label = k) AS support,
         (SELECT count(*) FROM scored WHERE prediction = k) AS predicted,
         (SELECT count(*) FROM scored WHERE label = k AND prediction = k) AS tp
  FROM classes
),
rates AS (
  SELECT CAST(k AS VARCHAR) AS row,
         CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall,
         CASE WHEN support + predicted = 0 THEN 0.0 ELSE 2 * tp / (support + predicted) END AS f1,
         CAST(support AS BIGINT) AS support, tp
  FROM per_class
),
total AS (SELECT sum(support) AS n, sum(tp) AS tp FROM rates)
SELECT row, precision, recall, f1, support FROM rates
UNION ALL
SELECT 'accuracy', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE),
       CASE WHEN n = 0 THEN 0.0 ELSE tp / n END, CAST(n AS BIGINT) FROM total
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM rates
UNION ALL
SELECT 'weighted avg',
       CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(precision * support) / sum(support) END,
       CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(recall * support) / sum(support) END,
       CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(f1 * support) / sum(support) END,
       CAST(sum(support) AS BIGINT)
FROM rates
