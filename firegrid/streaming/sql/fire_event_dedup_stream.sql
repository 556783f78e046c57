WITH
${events}
SELECT arrival_no, event_id, event_time, sensor_id, temperature, is_fire FROM events
QUALIFY event_id IS NULL OR arrival_no = min(arrival_no) OVER (PARTITION BY event_id)
