-- The event topic, decoded; `moment` is the event time if it is valid.
sent_events AS (
    WITH texts AS (SELECT msg_no, received_at, payload AS text FROM fire_messages),
    ${json_objects},
    fields AS (
        SELECT msg_no, received_at, doc, unnest(json_transform(doc, '{
            "event_time": "JSON", "event_id": "JSON", "sensor_id": "JSON", "latitude": "JSON",
            "longitude": "JSON", "temperature": "JSON", "is_fire": "JSON", "wind_speed_mph": "JSON",
            "wind_direction_deg": "JSON", "humidity_percent": "JSON"}'))
        FROM objects
    ),
    typed AS (
        SELECT msg_no, received_at AT TIME ZONE 'UTC' AS received_at, doc IS NOT NULL AS readable,
            CASE WHEN json_type(COLUMNS('_time|_id')) IN ('VARCHAR', 'BIGINT', 'UBIGINT')
                THEN json_extract_string(COLUMNS('_time|_id'), '$') END,
            CASE WHEN regexp_matches(COLUMNS('itude|temperature|wind|humidity'), '^-?\d')
                THEN COLUMNS('itude|temperature|wind|humidity')::DOUBLE END,
            CASE WHEN json_type(is_fire) = 'BOOLEAN' THEN is_fire::BOOLEAN END AS is_fire
        FROM fields
    ),
    ${moments}
    SELECT * FROM timed
)
