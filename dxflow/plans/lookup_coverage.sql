-- Match counts between current records and feed keys.
WITH records AS (SELECT DISTINCT record_id AS k FROM assessments),
keys AS (SELECT DISTINCT record_id AS k FROM lifestyle_updates WHERE record_id IS NOT NULL)
SELECT CAST((SELECT count(*) FROM records) AS BIGINT) AS n_records,
       CAST((SELECT count(*) FROM records r JOIN keys f ON r.k = f.k) AS BIGINT) AS n_matched,
       CAST((SELECT count(*) FROM records r WHERE r.k NOT IN (SELECT k FROM keys)) AS BIGINT) AS n_missing,
       CAST((SELECT count(*) FROM keys f WHERE f.k NOT IN (SELECT k FROM records)) AS BIGINT) AS n_orphan_keys,
       CAST((SELECT count(*) FROM lifestyle_updates WHERE record_id IS NULL) AS BIGINT) AS n_null_key_rows
