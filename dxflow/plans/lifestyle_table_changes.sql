-- Changes of the feature table from the midpoint of the arrival span to its end.
WITH bounds AS (
  SELECT (min(epoch_us(received_at)) + max(epoch_us(received_at))) // 2 AS t1, max(epoch_us(received_at)) AS t2
  FROM lifestyle_updates
),
s1 AS (SELECT record_id AS id, smoking_status, alcohol_consumption, diabetes, updated_at
  FROM lifestyle_updates
  WHERE record_id IS NOT NULL AND epoch_us(received_at) <= (SELECT t1 FROM bounds)
  QUALIFY row_number() OVER (
    PARTITION BY record_id
    ORDER BY updated_at DESC NULLS LAST, received_at DESC NULLS LAST,
             smoking_status ASC NULLS FIRST, alcohol_consumption ASC NULLS FIRST, diabetes ASC NULLS FIRST) = 1),
s2 AS (SELECT record_id AS id, smoking_status, alcohol_consumption, diabetes, updated_at
  FROM lifestyle_updates
  WHERE record_id IS NOT NULL AND epoch_us(received_at) <= (SELECT t2 FROM bounds)
  QUALIFY row_number() OVER (
    PARTITION BY record_id
    ORDER BY updated_at DESC NULLS LAST, received_at DESC NULLS LAST,
             smoking_status ASC NULLS FIRST, alcohol_consumption ASC NULLS FIRST, diabetes ASC NULLS FIRST) = 1)
SELECT b.id, 'insert' AS change_type, b.smoking_status, b.alcohol_consumption, b.diabetes
FROM s2 b LEFT JOIN s1 a ON a.id = b.id WHERE a.id IS NULL
UNION ALL
SELECT a.id, 'delete', a.smoking_status, a.alcohol_consumption, a.diabetes
FROM s1 a LEFT JOIN s2 b ON a.id = b.id WHERE b.id IS NULL
UNION ALL
SELECT a.id, 'update_preimage', a.smoking_status, a.alcohol_consumption, a.diabetes
FROM s1 a JOIN s2 b ON a.id = b.id WHERE a.smoking_status IS DISTINCT FROM b.smoking_status OR a.alcohol_consumption IS DISTINCT FROM b.alcohol_consumption OR a.diabetes IS DISTINCT FROM b.diabetes
UNION ALL
SELECT b.id, 'update_postimage', b.smoking_status, b.alcohol_consumption, b.diabetes
FROM s1 a JOIN s2 b ON a.id = b.id WHERE a.smoking_status IS DISTINCT FROM b.smoking_status OR a.alcohol_consumption IS DISTINCT FROM b.alcohol_consumption OR a.diabetes IS DISTINCT FROM b.diabetes
