-- SQL-safe name of every raw header: spaces to '_', lower case, drop U+2019,
-- then every character outside ASCII letters and digits to '_'.
SELECT layout_id, position, header,
       regexp_replace(replace(lower(replace(header, ' ', '_')), '’', ''), '[^a-zA-Z0-9]', '_', 'g') AS name
FROM intake_headers
