WITH RECURSIVE
${events},
origins AS (SELECT arrival_no AS id, * FROM fires),
${cones},
${footprint_shapes},
${zone_hits},
spots AS (SELECT arrival_no AS spot_id, longitude AS lon, latitude AS lat FROM fires),
${point_hits}
SELECT arrival_no, count(shape_id) AS structures,
    arrival_no IN (SELECT spot_id FROM contained) AS origin_in_building
FROM fires LEFT JOIN hits ON zone_id = arrival_no GROUP BY arrival_no
