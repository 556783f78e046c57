WITH RECURSIVE
${footprint_shapes},
spots AS MATERIALIZED (
    SELECT row_number() OVER () AS spot_id, id AS poi_id, lat, lon,
        6378137 * pi() / 180 AS north_m, north_m * cos(radians(lat)) AS east_m
    FROM (SELECT DISTINCT id, lat, lon FROM pois WHERE abs(lat) < 90 AND abs(lon) <= 180)
),
${point_hits},
feet AS (
    SELECT spot_id, shapes.id, (lon - x1) * east_m AS px, (lat - y1) * north_m AS py,
        (x2 - x1) * east_m AS dx, (y2 - y1) * north_m AS dy,
        least(1, greatest(0, (px * dx + py * dy) / nullif(dx * dx + dy * dy, 0))) AS along
    FROM spots
    JOIN shapes ON lat BETWEEN min_y - 0.0003 AND max_y + 0.0003
        AND lon + 31 / east_m >= min_x AND lon - 31 / east_m <= max_x
    JOIN edges ON edges.id = shapes.id
),
near AS (
    SELECT spot_id, id, min(sqrt((px - along * dx) ** 2 + (py - along * dy) ** 2)) AS metres,
        min(metres) OVER (PARTITION BY spot_id) AS least_metres
    FROM feet GROUP BY spot_id, id HAVING metres <= 30
)
SELECT poi_id AS id, lat, lon, count(metres) AS candidates, min(metres) AS distance_m,
    min(near.id) FILTER (metres <= least_metres + 0.001) AS footprint_id
FROM spots ANTI JOIN contained USING (spot_id) LEFT JOIN near USING (spot_id)
GROUP BY poi_id, lat, lon
