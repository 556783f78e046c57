WITH RECURSIVE
${events},
${facility_shapes},
stations AS (
    SELECT facility_id, building_name, x, y FROM facilities JOIN centroids ON id = facility_id
    WHERE building_type ILIKE '%fire station%'
)
SELECT arrival_no, facility_id, building_name, distance_deg
FROM fires LEFT JOIN LATERAL (
    SELECT *, sqrt((x - longitude) ** 2 + (y - latitude) ** 2) AS distance_deg
    FROM stations ORDER BY distance_deg, facility_id LIMIT 1
) ON true
