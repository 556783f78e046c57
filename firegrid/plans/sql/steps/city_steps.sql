-- How many building cells apart each city and each facility of its widest view are.
${facility_shapes},
city_steps AS (
    SELECT city_id, id AS facility_id, cell,
        greatest(abs(cell_x - city_x), abs(cell_y - city_y)) AS steps
    FROM (
        SELECT city_id, floor((longitude + 180) / (360 / 16384)) AS city_x,
            floor((latitude + 90) / (360 / 16384)) AS city_y
        FROM cities
    )
    JOIN centroids ON abs(cell_x - city_x) <= 25 AND abs(cell_y - city_y) <= 25
)
