WITH RECURSIVE
${hotspots},
origins AS (
    SELECT detection_id AS id, *, 500 * sqrt(greatest(coalesce(frp, 0) / 20, 1)) AS radius_m,
        radius_m / 111000 AS radius
    FROM detections
),
${discs},
${facility_shapes},
${zone_hits}
SELECT detection_id, facility_id, acquired_at, frp, radius_m, building_type, building_name
FROM hits JOIN origins ON id = zone_id JOIN facilities ON facility_id = shape_id
