WITH RECURSIVE
zones AS (
    SELECT 1 AS id, [[-117.4361, 33.9133], [-117.3561, 33.9133], [-117.3561, 33.9933],
        [-117.4361, 33.9933], [-117.4361, 33.9133]]::DOUBLE[][] AS ring
),
${footprint_shapes},
${zone_hits}
SELECT id AS footprint_id, len(points)::INT AS points, wkt FROM hits JOIN shapes ON id = shape_id
