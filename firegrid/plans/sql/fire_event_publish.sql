WITH
${events}
SELECT arrival_no, if(starts_with(sensor_id, 'sensor_'), sensor_id, NULL) AS msg_key,
    if(msg_key IS NULL, NULL, row_number() OVER (PARTITION BY sensor_id ORDER BY arrival_no))
        AS key_seq,
    strftime(event_time, '%Y-%m-%dT%H:%M:%S.%fZ') AS time_text,
    json_merge_patch('{}', to_json(struct_pack(
        event_time := time_text, event_id, sensor_id, latitude, longitude, temperature, is_fire,
        wind_speed_mph, wind_direction_deg, humidity_percent)))::VARCHAR AS payload
FROM events
