-- Winning line per record (greatest batch, then line) and its distinct line count.
WITH ranked AS (
  SELECT record_id, batch_id, line_no, ingested_at,
         row_number() OVER (PARTITION BY record_id ORDER BY batch_id DESC, line_no DESC) AS rn
  FROM assessments
),
versions AS (
  SELECT record_id, count(*) AS n_versions
  FROM (SELECT DISTINCT record_id, batch_id, line_no FROM assessments)
  GROUP BY record_id
)
SELECT r.record_id, r.batch_id, r.line_no, r.ingested_at, CAST(v.n_versions AS BIGINT) AS n_versions
FROM ranked r JOIN versions v ON r.record_id = v.record_id
WHERE r.rn = 1
