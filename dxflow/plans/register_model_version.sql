-- The row appended when the newest finished run is registered under the model
-- name of the newest registration: the next version, with the alias moved.
WITH newest AS (SELECT model_name FROM model_registrations ORDER BY registered_at DESC, run_id LIMIT 1),
finished AS (SELECT run_id FROM runs WHERE status = 'FINISHED' ORDER BY start_time DESC, run_id LIMIT 1)
SELECT n.model_name, f.run_id,
       CAST((SELECT count(*) FROM model_registrations m WHERE m.model_name = n.model_name) + 1 AS BIGINT) AS version,
       'latest-model' AS alias
FROM newest n, finished f
