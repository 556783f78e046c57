WITH RECURSIVE
${footprint_shapes}
SELECT id AS footprint_id, len(shape)::INT AS polygons,
    (len(flatten(shape)) - len(shape))::INT AS holes, x AS centroid_lon, y AS centroid_lat,
    weight * (6378137 * pi() / 180) ** 2 * cos(radians(y)) AS area_m2
FROM shapes JOIN centroids USING (id)
