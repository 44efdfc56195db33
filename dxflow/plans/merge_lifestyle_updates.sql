-- Current answers per non-null record id: newest updated_at, then received_at,
-- then the smallest answers (nulls first).
SELECT record_id AS id, smoking_status, alcohol_consumption, diabetes, updated_at
  FROM lifestyle_updates
  WHERE record_id IS NOT NULL AND TRUE
  QUALIFY row_number() OVER (
    PARTITION BY record_id
    ORDER BY updated_at DESC NULLS LAST, received_at DESC NULLS LAST,
             smoking_status ASC NULLS FIRST, alcohol_consumption ASC NULLS FIRST, diabetes ASC NULLS FIRST) = 1
