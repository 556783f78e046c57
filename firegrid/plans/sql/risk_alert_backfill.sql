WITH RECURSIVE
${events},
origins AS (
    SELECT arrival_no AS id, * FROM fires
    WHERE event_time IS NOT NULL
        AND (event_id IS NULL OR arrival_no IN (SELECT min(arrival_no) FROM events
            GROUP BY event_id))
),
${cones},
${facility_shapes},
${zone_hits}
SELECT arrival_no, facility_id, event_id, event_time, event_time::DATE AS event_date,
    building_type, building_name
FROM hits JOIN origins ON id = zone_id JOIN facilities ON facility_id = shape_id
