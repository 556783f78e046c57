-- The shapes of the delivered features, by line number.
${features},
parsed AS (
    WITH texts AS (SELECT line_no, feature AS text FROM features),
    ${json_objects}
    SELECT line_no AS id, doc ->> '$.geometry.type' AS kind, CASE kind
        WHEN 'Polygon' THEN [TRY_CAST(doc -> '$.geometry.coordinates' AS DOUBLE[][][])]
        WHEN 'MultiPolygon' THEN TRY_CAST(doc -> '$.geometry.coordinates' AS DOUBLE[][][][])
    END AS shape
    FROM objects
),
${readable_shapes}
