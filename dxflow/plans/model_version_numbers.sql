-- Version numbers within each model name by (registered_at, run_id).
SELECT model_name, CAST(row_number() OVER (PARTITION BY model_name ORDER BY registered_at, run_id) AS BIGINT) AS version,
       run_id, registered_at
FROM model_registrations
