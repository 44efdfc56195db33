-- Dense positional ids from 0 in file order.
SELECT CAST(row_number() OVER (ORDER BY batch_id, line_no) - 1 AS BIGINT) AS row_id, batch_id, line_no, record_id
FROM assessments
