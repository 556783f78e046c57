WITH
${satellite_events}
SELECT event_id, event_time, sensor_id, latitude, longitude, temperature, true AS is_fire,
    wind_speed_mph, wind_direction_deg, humidity_percent
FROM enriched
