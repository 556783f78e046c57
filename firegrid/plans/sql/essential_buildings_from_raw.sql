WITH RECURSIVE
${delivered_shapes},
${elements},
spots AS (SELECT [response_no, element_no] AS spot_id, * FROM elements),
${point_hits}
SELECT shape_id AS line_no, response_no, element_no, spots.id::VARCHAR AS poi_id,
    type AS building_type, name AS building_name, x AS centroid_lon, y AS centroid_lat, cell
FROM contained JOIN spots USING (spot_id) JOIN centroids ON centroids.id = shape_id
