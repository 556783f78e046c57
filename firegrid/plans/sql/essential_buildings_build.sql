WITH RECURSIVE
${footprint_shapes},
spots AS MATERIALIZED (SELECT row_number() OVER () AS spot_id, * FROM pois),
${point_hits}
SELECT shape_id AS footprint_id, spots.id AS poi_id, type AS building_type, name AS building_name,
    x AS centroid_lon, y AS centroid_lat, cell
FROM contained JOIN spots USING (spot_id) JOIN centroids ON centroids.id = shape_id
