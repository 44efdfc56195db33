-- The 0/1 label of each distinct intake line: exactly 'Yes' is 1.
SELECT DISTINCT batch_id, line_no, alzheimers_diagnosis AS raw,
       CAST(CASE WHEN alzheimers_diagnosis = 'Yes' THEN 1 ELSE 0 END AS BIGINT) AS label
FROM assessments
