-- One row per run and metric entry.
SELECT run_id, experiment, k AS metric, v AS value
FROM (SELECT run_id, experiment, unnest(map_keys(metrics)) AS k, unnest(map_values(metrics)) AS v FROM runs)
