-- Exact-size split of current records: the ceil(0.2 n) smallest (md5('42:' || id), id) are test.
WITH current AS (
  SELECT * FROM assessments
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY batch_id DESC, line_no DESC) = 1
),
ids AS (SELECT record_id AS id FROM current),
ranked AS (
  SELECT id, row_number() OVER (ORDER BY md5('42:' || id), id) AS r, count(*) OVER () AS n FROM ids
),
splits AS (
  SELECT id, CASE WHEN r <= ceil(n * CAST(0.2 AS DOUBLE)) THEN 'test' ELSE 'train' END AS split FROM ranked
)
SELECT id, split FROM splits
