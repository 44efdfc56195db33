-- Newest registration carrying latest-model per model, with its run's model path.
WITH v AS (
  SELECT model_name, run_id, alias,
         CAST(row_number() OVER (PARTITION BY model_name ORDER BY registered_at, run_id) AS BIGINT) AS version
  FROM model_registrations
),
newest AS (
  SELECT model_name, version, run_id FROM v WHERE alias = 'latest-model'
  QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY version DESC) = 1
)
SELECT n.model_name, n.version, n.run_id, r.model_path
FROM newest n LEFT JOIN runs r ON r.run_id = n.run_id
