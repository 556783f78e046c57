-- An alert for each fire on the event topic and each facility in its cone.
${sent_events},
origins AS (
    SELECT msg_no AS id, * FROM sent_events
    WHERE is_fire AND abs(latitude) < 90 AND abs(longitude) <= 180
),
${cones},
${facility_shapes},
${zone_hits},
raised AS (
    SELECT msg_no, facility_id, event_id, event_time, latitude AS fire_lat, longitude AS fire_lon,
        temperature, wind_speed_mph, wind_direction_deg, humidity_percent,
        building_type, building_name, wkt AS building_geom, moment, received_at
    FROM hits JOIN origins ON msg_no = zone_id JOIN facilities ON facility_id = shape_id
    JOIN shapes ON shapes.id = shape_id
)
