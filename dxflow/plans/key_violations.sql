-- Feed keys that are null or appear on more than one row.
SELECT record_id, CAST(count(*) AS BIGINT) AS n_rows
FROM lifestyle_updates
GROUP BY record_id
HAVING record_id IS NULL OR count(*) > 1
