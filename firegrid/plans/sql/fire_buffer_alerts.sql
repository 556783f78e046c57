WITH RECURSIVE
${events},
origins AS (SELECT arrival_no AS id, longitude, latitude, 500 / 111000 AS radius FROM fires),
${discs},
${facility_shapes},
${zone_hits}
SELECT arrival_no, facility_id, event_id, building_name,
    sqrt((x - longitude) ** 2 + (y - latitude) ** 2) AS distance_deg
FROM hits JOIN fires ON arrival_no = zone_id JOIN facilities ON facility_id = shape_id
JOIN centroids ON id = shape_id
