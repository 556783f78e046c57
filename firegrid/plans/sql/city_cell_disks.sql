WITH RECURSIVE
${city_steps},
disks AS (
    SELECT city_id, unnest([10, 15, 25]) AS rings, unnest([0.1, 0.3, 0.6]::DOUBLE[]) AS margin
    FROM cities
)
SELECT disks.city_id, rings, margin, ((2 * rings + 1) ** 2)::BIGINT AS disk_cells,
    count(DISTINCT cell) AS occupied_cells, count(cell) AS facilities,
    count(cell) / (SELECT nullif(count(*), 0) FROM shapes) AS share
FROM disks LEFT JOIN city_steps ON disks.city_id = city_steps.city_id AND steps <= rings
GROUP BY disks.city_id, rings, margin
