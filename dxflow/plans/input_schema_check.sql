-- Scoring-request columns against the input schema saved with the newest run.
WITH chosen AS (
  SELECT input_schema FROM runs ORDER BY start_time DESC, run_id LIMIT 1
),
expected AS (
  SELECT x.name AS name, x.type AS type
  FROM (SELECT unnest(CAST(json_extract(input_schema, '$.inputs') AS STRUCT(name VARCHAR, type VARCHAR)[])) AS x FROM chosen)
),
actual AS (
  SELECT column_name AS name,
         CASE data_type WHEN 'BIGINT' THEN 'long' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                        ELSE lower(data_type) END AS type
  FROM information_schema.columns WHERE table_name = 'score_requests'
)
SELECT coalesce(e.name, a.name) AS "column", e.type AS expected_type, a.type AS actual_type,
       CASE WHEN a.name IS NULL THEN 'missing' WHEN e.name IS NULL THEN 'extra'
            WHEN e.type = a.type THEN 'ok' ELSE 'type_mismatch' END AS status
FROM expected e FULL OUTER JOIN actual a ON lower(e.name) = lower(a.name)
