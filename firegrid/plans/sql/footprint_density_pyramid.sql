WITH RECURSIVE
${footprint_shapes},
counts AS (
    SELECT level, floor((x + 180) / (360 / 2 ** level))::INT AS cell_x,
        floor((y + 90) / (360 / 2 ** level))::INT AS cell_y, count(*) AS buildings
    FROM (SELECT x, y, unnest([6, 8, 10, 12, 14]) AS level FROM centroids) GROUP BY ALL
)
SELECT *, buildings / sum(buildings) OVER (
    PARTITION BY level, if(level > 6, [floor(cell_x / 4), floor(cell_y / 4)], NULL)) AS parent_share
FROM counts
