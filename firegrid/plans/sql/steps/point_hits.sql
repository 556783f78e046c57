-- `contained`: the `spots (spot_id, lon, lat)` and the `shapes` that they lie strictly inside.
boxed AS MATERIALIZED (
    SELECT spot_id, lon, lat, shapes.id
    FROM spots JOIN shapes ON lon BETWEEN min_x AND max_x AND lat BETWEEN min_y AND max_y
),
contained AS (
    SELECT spot_id, id AS shape_id FROM boxed JOIN edges USING (id) GROUP BY spot_id, id
    HAVING count(*) FILTER (
            (y1 > lat) != (y2 > lat) AND lon < x1 + (x2 - x1) * (lat - y1) / (y2 - y1)) % 2 = 1
        AND NOT bool_or((x2 - x1) * (lat - y1) = (y2 - y1) * (lon - x1)
            AND lon BETWEEN least(x1, x2) AND greatest(x1, x2)
            AND lat BETWEEN least(y1, y2) AND greatest(y1, y2))
)
