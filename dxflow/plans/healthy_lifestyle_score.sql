-- Lifestyle score of every current record from its exact activity level.
WITH current AS (
  SELECT * FROM assessments
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY batch_id DESC, line_no DESC) = 1
)
SELECT record_id AS id, physical_activity_level,
       CAST(CASE physical_activity_level WHEN 'Low' THEN 0 WHEN 'Medium' THEN 5 WHEN 'High' THEN 10 ELSE 5 END AS INTEGER)
         AS healthy_lifestyle_score
FROM current
