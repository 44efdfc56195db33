-- One row per run and parameter entry.
SELECT run_id, k AS param, v AS value
FROM (SELECT run_id, unnest(map_keys(params)) AS k, unnest(map_values(params)) AS v FROM runs)
