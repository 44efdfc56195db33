-- Distinct lines ingested more than 30 days (UTC calendar dates) after the visit.
SELECT DISTINCT batch_id, line_no, record_id, visit_date, ingested_at,
       CAST(date_diff('day', visit_date, CAST(timezone('UTC', ingested_at) AS DATE)) AS INTEGER) AS lag_days
FROM assessments
WHERE date_diff('day', visit_date, CAST(timezone('UTC', ingested_at) AS DATE)) > 30
