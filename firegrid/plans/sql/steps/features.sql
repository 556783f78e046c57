-- The delivered lines that hold a feature, without the punctuation of their collection.
features AS (
    SELECT line_no, file_name, regexp_replace(regexp_replace(line, ',$', ''), '\]\}$', '')
        AS feature
    FROM (
        SELECT *, regexp_replace(line_text, '^[\s\v\pZ]+|[\s\v\pZ]+$', '', 'g') AS line
        FROM footprint_lines
    )
    WHERE starts_with(line, '{"type":"Feature"')
)
