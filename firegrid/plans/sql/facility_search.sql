WITH RECURSIVE
${facility_shapes},
buildings AS (SELECT * FROM facilities JOIN centroids ON id = facility_id),
${categories},
searches (term, wanted) AS (
    VALUES ('station', 'Emergency'), ('center', 'Medical'), ('academy', NULL)
)
SELECT term, facility_id, building_name, category, x AS centroid_lon, y AS centroid_lat,
    row_number() OVER (PARTITION BY term ORDER BY building_name, facility_id) AS place
FROM categorised
JOIN searches ON contains(lower(building_name), term) AND category = coalesce(wanted, category)
