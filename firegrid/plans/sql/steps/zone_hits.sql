-- `hits`: the `zones` and `shapes` whose borders meet, or of which one has a corner in the other.
zone_edges AS (
    SELECT id AS zone_id, side_no, tail[1] AS u1, tail[2] AS v1, head[1] AS u2, head[2] AS v2
    FROM (
        SELECT id, unnest(ring[:-2]) AS tail, unnest(ring[2:]) AS head,
            unnest(range(1, len(ring))) AS side_no
        FROM zones
    )
),
near AS MATERIALIZED (
    SELECT zone_id, id
    FROM (
        SELECT zone_id, min(u1) AS west, min(v1) AS south, max(u1) AS east, max(v1) AS north
        FROM zone_edges GROUP BY zone_id
    )
    JOIN shapes ON min_x <= east AND west <= max_x AND min_y <= north AND south <= max_y
),
ring_tests AS (
    SELECT zone_id, id,
        bool_or(least(x1, x2) <= greatest(u1, u2) AND least(u1, u2) <= greatest(x1, x2)
            AND least(y1, y2) <= greatest(v1, v2) AND least(v1, v2) <= greatest(y1, y2)
            AND sign((u2 - u1) * (y1 - v1) - (v2 - v1) * (x1 - u1))
                * sign((u2 - u1) * (y2 - v1) - (v2 - v1) * (x2 - u1)) <= 0
            AND sign((x2 - x1) * (v1 - y1) - (y2 - y1) * (u1 - x1))
                * sign((x2 - x1) * (v2 - y1) - (y2 - y1) * (u2 - x1)) <= 0) AS borders_meet,
        count(*) FILTER (edge_no = 1 AND (v1 > y1) != (v2 > y1)
            AND x1 < u1 + (u2 - u1) * (y1 - v1) / (v2 - v1)) % 2 = 1 AS ring_in_zone,
        count(*) FILTER (side_no = 1 AND (y1 > v1) != (y2 > v1)
            AND u1 < x1 + (x2 - x1) * (v1 - y1) / (y2 - y1)) AS crossings
    FROM near JOIN edges USING (id) JOIN zone_edges USING (zone_id)
    GROUP BY zone_id, id, polygon_no, ring_no
),
hits AS (
    SELECT zone_id, id AS shape_id FROM ring_tests GROUP BY zone_id, id
    HAVING bool_or(borders_meet OR ring_in_zone) OR sum(crossings) % 2 = 1
)
