-- Positive rate per site over current records.
WITH current AS (
  SELECT * FROM assessments
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY batch_id DESC, line_no DESC) = 1
)
SELECT site_id, CAST(count(*) AS BIGINT) AS n_records,
       CAST(sum(CASE WHEN alzheimers_diagnosis = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS n_positive,
       sum(CASE WHEN alzheimers_diagnosis = 'Yes' THEN 1 ELSE 0 END) / count(*) AS positive_rate
FROM current GROUP BY site_id
