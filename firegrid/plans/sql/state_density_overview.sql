WITH RECURSIVE
${facility_shapes},
counts AS (
    SELECT floor((x + 180) / (360 / 1024))::INT AS cell_x,
        floor((y + 90) / (360 / 1024))::INT AS cell_y, count(*) AS building_count
    FROM centroids GROUP BY 1, 2
)
SELECT *, sum(building_count) OVER ()::BIGINT AS state_total, count(*) OVER () AS cells FROM counts
