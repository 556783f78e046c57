-- The rows of `texts` with `doc`: their `text`, if that is exactly one JSON object.
objects AS (
    SELECT * EXCLUDE (text),
        CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{')
            AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}]')
        THEN text::JSON END AS doc
    FROM texts
)
