-- Feature table as of the midpoint of the feed's arrival span.
WITH bounds AS (
  SELECT (min(epoch_us(received_at)) + max(epoch_us(received_at))) // 2 AS t1, max(epoch_us(received_at)) AS t2
  FROM lifestyle_updates
)
SELECT record_id AS id, smoking_status, alcohol_consumption, diabetes, updated_at
  FROM lifestyle_updates
  WHERE record_id IS NOT NULL AND epoch_us(received_at) <= (SELECT t1 FROM bounds)
  QUALIFY row_number() OVER (
    PARTITION BY record_id
    ORDER BY updated_at DESC NULLS LAST, received_at DESC NULLS LAST,
             smoking_status ASC NULLS FIRST, alcohol_consumption ASC NULLS FIRST, diabetes ASC NULLS FIRST) = 1
