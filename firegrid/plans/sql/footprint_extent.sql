WITH RECURSIVE
${footprint_shapes}
SELECT (SELECT count(*) FROM footprints) AS records, count(*) AS readable,
    min(min_x) AS min_lon, min(min_y) AS min_lat, max(max_x) AS max_lon, max(max_y) AS max_lat,
    (min_lon + max_lon) / 2 AS mid_lon, (min_lat + max_lat) / 2 AS mid_lat
FROM shapes
