-- Every scoring request with the current lifestyle answers of its record (null when none).
WITH requests AS (SELECT DISTINCT * FROM score_requests),
features AS (SELECT record_id AS id, smoking_status, alcohol_consumption, diabetes, updated_at
  FROM lifestyle_updates
  WHERE record_id IS NOT NULL AND TRUE
  QUALIFY row_number() OVER (
    PARTITION BY record_id
    ORDER BY updated_at DESC NULLS LAST, received_at DESC NULLS LAST,
             smoking_status ASC NULLS FIRST, alcohol_consumption ASC NULLS FIRST, diabetes ASC NULLS FIRST) = 1)
SELECT r.request_id, r.record_id, f.smoking_status, f.alcohol_consumption, f.diabetes, f.updated_at AS answered_at
FROM requests r LEFT JOIN features f ON f.id = r.record_id
