-- The readable ones among `parsed (id, shape)` with their bounds, their edges and their centroids.
shapes AS MATERIALIZED (
    SELECT id, shape, flatten(flatten(shape)) AS points,
        list_min([p[1] FOR p IN points]) AS min_x, list_min([p[2] FOR p IN points]) AS min_y,
        list_max([p[1] FOR p IN points]) AS max_x, list_max([p[2] FOR p IN points]) AS max_y,
        translate(regexp_replace(shape::VARCHAR, '\[([^][,]+), ([^][,]+)\]', '\1 \2', 'g'), '[]',
            '()')
            AS nested,
        if(len(shape) > 1, 'MULTIPOLYGON ' || nested, 'POLYGON ' || nested[2:-2]) AS wkt
    FROM parsed
    WHERE list_bool_and([len(polygon) > 0 FOR polygon IN shape])
        AND list_bool_and([len(ring) >= 4 AND ring[1] = ring[-1] FOR ring IN flatten(shape)])
        AND list_bool_and([
            (len(p) = 2 AND isfinite(p[1] + p[2])) IS TRUE FOR p IN flatten(flatten(shape))])
),
edges AS MATERIALIZED (
    SELECT id, polygon_no, ring_no, edge_no, origin[1] AS x0, origin[2] AS y0,
        tail[1] AS x1, tail[2] AS y1, head[1] AS x2, head[2] AS y2
    FROM (
        SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS tail, unnest(ring[2:]) AS head,
            unnest(range(1, len(ring))) AS edge_no
        FROM (
            SELECT * EXCLUDE (polygon),
                unnest(polygon) AS ring, generate_subscripts(polygon, 1) AS ring_no
            FROM (
                SELECT id, points[1] AS origin,
                    unnest(shape) AS polygon, generate_subscripts(shape, 1) AS polygon_no
                FROM shapes
            )
        )
    )
),
ring_sums AS (
    SELECT id, x0, y0,
        if(abs(sum(cross_product)) / 2 > sum(length) / 2 ** 45, sign(sum(cross_product)), 0)
            * if(ring_no = 1, 1, -1) AS way,
        sum(cross_product) / 2 AS area, sum(length) AS length,
        sum((ax + bx) * cross_product) / 6 AS area_x, sum((ay + b_y) * cross_product) / 6 AS area_y,
        sum((ax + bx) * length) / 2 AS length_x, sum((ay + b_y) * length) / 2 AS length_y
    FROM (
        SELECT *, x1 - x0 AS ax, y1 - y0 AS ay, x2 - x0 AS bx, y2 - y0 AS b_y,
            ax * b_y - bx * ay AS cross_product, sqrt((x2 - x1) ** 2 + (y2 - y1) ** 2) AS length
        FROM edges
    )
    GROUP BY id, x0, y0, polygon_no, ring_no
),
centroids AS (
    SELECT id, if(abs(sum(way * area)) > sum(length) / 2 ** 45, sum(way * area), 0) AS weight,
        x0 + CASE WHEN weight != 0 THEN sum(way * area_x) / weight
            WHEN sum(length) > 0 THEN sum(length_x) / sum(length) ELSE 0 END AS x,
        y0 + CASE WHEN weight != 0 THEN sum(way * area_y) / weight
            WHEN sum(length) > 0 THEN sum(length_y) / sum(length) ELSE 0 END AS y,
        floor((x + 180) / (360 / 16384))::BIGINT AS cell_x,
        floor((y + 90) / (360 / 16384))::BIGINT AS cell_y,
        (14::BIGINT << 58) + cell_x * (1 << 29) + cell_y AS cell
    FROM ring_sums GROUP BY id, x0, y0
)
