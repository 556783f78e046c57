-- The elements of the successful map answers, with the type and name that the extract gives them.
elements AS (
    WITH texts AS (SELECT response_no, body AS text FROM poi_responses WHERE http_status = 200),
    ${json_objects},
    entries AS (
        SELECT response_no, unnest(entries) AS entry, generate_subscripts(entries, 1) AS element_no
        FROM (SELECT response_no, json_extract(doc, '$.elements[*]') AS entries FROM objects)
    ),
    fields AS (
        SELECT response_no, element_no, json_extract(entry, '$.id') AS id,
            json_extract_string(entry, '$.type') AS element_type,
            unnest(json_transform(if(element_type = 'node', entry, json_extract(entry, '$.center')),
                '{"lat": "JSON", "lon": "JSON"}')),
            unnest(json_transform(json_extract(entry, '$.tags'),
                '{"amenity": "JSON", "building": "JSON", "emergency": "JSON", "name": "JSON"}'))
        FROM entries
    ),
    typed AS (
        SELECT response_no, element_no::INT AS element_no, element_type,
            CASE WHEN json_type(id) IN ('BIGINT', 'UBIGINT') THEN id::BIGINT END AS id,
            CASE WHEN regexp_matches(COLUMNS('^l'), '^-?\d') THEN COLUMNS('^l')::DOUBLE END,
            CASE WHEN json_type(COLUMNS('amenity|building|emergency|name'))
                IN ('VARCHAR', 'BIGINT', 'UBIGINT')
                THEN json_extract_string(COLUMNS('amenity|building|emergency|name'), '$') END
        FROM fields
    )
    SELECT * REPLACE (coalesce(name, 'Unknown') AS name),
        string_split(replace(coalesce(amenity, building, emergency, 'Unknown'), '_', ' '), '')
            AS letters,
        array_to_string(list_transform(letters, lambda letter, i: if(
            regexp_matches(letters[i - 1], '[\p{Ll}\p{Lu}\p{Lt}]'), lower(letter), upper(letter))),
                '')
            AS type
    FROM typed
)
