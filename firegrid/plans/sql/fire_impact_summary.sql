WITH RECURSIVE
${events},
origins AS (SELECT arrival_no AS id, * FROM fires),
${cones},
${facility_shapes},
${zone_hits},
buildings AS (SELECT * FROM facilities),
${categories}
SELECT arrival_no, count(*) FILTER (category = 'Medical') AS medical,
    count(*) FILTER (category = 'Education') AS education,
    count(*) FILTER (category = 'Emergency') AS emergency,
    count(*) FILTER (category = 'Civic/Other') AS civic_other, count(category) AS total
FROM fires LEFT JOIN hits ON zone_id = arrival_no LEFT JOIN categorised ON facility_id = shape_id
GROUP BY arrival_no
