WITH RECURSIVE
${events},
${footprint_shapes},
sparks AS (
    SELECT id AS src, x AS from_x, y AS from_y, 50 AS reach_m FROM centroids
    UNION
    SELECT NULL, longitude, latitude, 100 FROM fires
),
jumps AS MATERIALIZED (
    SELECT DISTINCT src, id AS dst
    FROM sparks JOIN centroids ON y BETWEEN from_y - 0.001 AND from_y + 0.001
    WHERE 2 * 6378137 * asin(least(1, sqrt(sin(radians(y - from_y) / 2) ** 2
        + cos(radians(y)) * cos(radians(from_y)) * sin(radians(x - from_x) / 2) ** 2))) <= reach_m
),
reached (footprint_id, hops, seed_id) AS (
    SELECT dst, 0, dst FROM jumps WHERE src IS NULL
    UNION ALL
    SELECT dst, hops + 1, min(seed_id) FROM reached JOIN jumps ON src = footprint_id
    WHERE hops < 20 GROUP BY dst, hops
)
SELECT * FROM reached QUALIFY hops = min(hops) OVER (PARTITION BY footprint_id)
