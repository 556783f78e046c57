WITH RECURSIVE
${footprint_shapes},
near AS MATERIALIZED (
    SELECT a.id AS a_id, b.id AS b_id, a.shape = b.shape AS identical
    FROM shapes a JOIN shapes b ON a.min_x <= b.max_x AND b.min_x <= a.max_x
        AND a.min_y <= b.max_y AND b.min_y <= a.max_y AND a.id != b.id
),
edge_tests AS (
    SELECT a_id, b_id, identical,
        bool_or(least(a.x1, a.x2) <= greatest(b.x1, b.x2)
            AND least(b.x1, b.x2) <= greatest(a.x1, a.x2)
            AND least(a.y1, a.y2) <= greatest(b.y1, b.y2)
                AND least(b.y1, b.y2) <= greatest(a.y1, a.y2)
            AND sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
                * sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) <= 0
            AND sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
                * sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) <= 0)
                    AS meets,
        count(*) FILTER ((b.y1 > a.y1) != (b.y2 > a.y1)
            AND a.x1 < b.x1 + (b.x2 - b.x1) * (a.y1 - b.y1) / (b.y2 - b.y1)) % 2 = 1
                AS starts_inside
    FROM near JOIN edges a ON a.id = a_id JOIN edges b ON b.id = b_id
    GROUP BY a_id, b_id, identical, a.polygon_no, a.ring_no, a.edge_no
)
SELECT DISTINCT least(a_id, b_id) AS left_id, greatest(a_id, b_id) AS right_id, identical
FROM edge_tests WHERE meets OR starts_inside
