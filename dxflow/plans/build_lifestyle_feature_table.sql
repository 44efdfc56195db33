-- Feature table rows: id and the three lifestyle answers of every prepared row.
WITH current AS (
  SELECT * FROM assessments
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY batch_id DESC, line_no DESC) = 1
)
SELECT record_id AS id, smoking_status, alcohol_consumption, diabetes FROM current
