-- Finished runs per experiment and their recorded F1.
WITH f AS (SELECT experiment, run_id, metrics['f1'] AS f1 FROM runs WHERE status = 'FINISHED'),
best AS (
  SELECT experiment, run_id AS best_run_id FROM f WHERE f1 IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY f1 DESC, run_id) = 1
)
SELECT f.experiment, CAST(count(*) AS BIGINT) AS n_runs, CAST(count(f.f1) AS BIGINT) AS n_with_f1,
       max(f.f1) AS best_f1, any_value(b.best_run_id) AS best_run_id, avg(f.f1) AS mean_f1
FROM f LEFT JOIN best b ON b.experiment = f.experiment
GROUP BY f.experiment
