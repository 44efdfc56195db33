-- Append-stable split: test when the first 8 hex digits of md5('42:' || id) are below 0.2 * 2^32.
WITH current AS (
  SELECT * FROM assessments
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY batch_id DESC, line_no DESC) = 1
)
SELECT record_id AS id, CASE WHEN CAST(('0x' || substr(md5('42:' || record_id), 1, 8)) AS UBIGINT) < CAST(0.2 AS DOUBLE) * 4294967296.0 THEN 'test' ELSE 'train' END AS split FROM current
