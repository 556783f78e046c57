WITH RECURSIVE
${satellite_events},
origins AS (SELECT event_id AS id, * FROM enriched),
${cones},
${facility_shapes},
${zone_hits}
SELECT event_id, facility_id, event_time, sensor_id, wind_speed_mph, wind_direction_deg,
    building_type, building_name
FROM hits JOIN origins ON id = zone_id JOIN facilities ON facility_id = shape_id
