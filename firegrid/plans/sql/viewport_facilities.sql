WITH RECURSIVE
${facility_shapes}
SELECT city_id, facility_id, building_name, x AS centroid_lon, y AS centroid_lat,
    count(*) OVER (PARTITION BY city_id) AS viewport_count
FROM facilities JOIN centroids ON id = facility_id
JOIN cities ON longitude - 0.05 < x AND x < longitude + 0.05
    AND latitude - 0.05 < y AND y < latitude + 0.05
