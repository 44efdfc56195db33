-- Newest run of the newest run's experiment tagged branch = main.
WITH newest AS (SELECT experiment FROM runs ORDER BY start_time DESC, run_id LIMIT 1)
SELECT run_id, start_time, status, metrics['f1'] AS f1
FROM runs
WHERE experiment = (SELECT experiment FROM newest) AND tags['branch'] = 'main'
ORDER BY start_time DESC, run_id
LIMIT 1
