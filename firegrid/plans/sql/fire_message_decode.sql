WITH
${sent_events}
SELECT msg_no, readable, event_time, event_id, sensor_id, latitude, longitude, temperature, is_fire,
    wind_speed_mph, wind_direction_deg, humidity_percent
FROM sent_events
