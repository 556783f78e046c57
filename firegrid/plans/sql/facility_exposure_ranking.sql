WITH RECURSIVE
${events},
origins AS (
    SELECT arrival_no AS id, * FROM fires
    WHERE event_id NOT LIKE 'sim_%' AND event_id NOT LIKE 'stress_test_%'
),
${cones},
${facility_shapes},
${zone_hits}
SELECT shape_id AS facility_id, count(DISTINCT event_id) AS fires,
    count(DISTINCT event_time::DATE) AS days,
    min(event_time) AS first_threat, max(event_time) AS last_threat,
    rank() OVER (ORDER BY count(DISTINCT event_id) DESC) AS place
FROM hits JOIN origins ON id = zone_id GROUP BY shape_id
