WITH
${delivered_shapes}
SELECT id AS line_no, kind, len(shapes.shape)::INT AS polygons,
    len(flatten(shapes.shape))::INT AS rings, len(points)::INT AS points,
    min_x AS min_lon, min_y AS min_lat, max_x AS max_lon, max_y AS max_lat,
    if(kind = 'Polygon', wkt, 'MULTIPOLYGON ' || nested) AS wkt
FROM shapes JOIN parsed USING (id)
