WITH
${events}
SELECT sensor_id, arrival_no, event_time, latitude, longitude, temperature, is_fire,
    count(*) OVER sensor AS readings, max(event_time) FILTER (is_fire) OVER sensor AS last_fire_time
FROM events WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
WINDOW sensor AS (PARTITION BY sensor_id)
QUALIFY row_number() OVER (sensor ORDER BY event_time DESC, arrival_no DESC) = 1
