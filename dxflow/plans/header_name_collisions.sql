-- Layouts in which two or more headers normalise to the same name.
WITH named AS (
  SELECT layout_id, header,
         regexp_replace(replace(lower(replace(header, ' ', '_')), '’', ''), '[^a-zA-Z0-9]', '_', 'g') AS name
  FROM intake_headers
)
SELECT layout_id, name, CAST(count(*) AS BIGINT) AS n_headers, list_sort(list(header)) AS headers
FROM named
GROUP BY layout_id, name
HAVING count(*) >= 2
