-- The alert topic, decoded; `moment` is the event time if it is valid.
sent_alerts AS (
    WITH texts AS (SELECT msg_no, received_at, payload AS text FROM alert_messages),
    ${json_objects},
    fields AS (
        SELECT msg_no, received_at, doc, unnest(json_transform(doc, '{
            "event_id": "JSON", "event_time": "JSON", "fire_lat": "JSON", "fire_lon": "JSON",
            "temperature": "JSON", "wind_speed_mph": "JSON", "wind_direction_deg": "JSON",
            "humidity_percent": "JSON", "building_name": "JSON", "building_type": "JSON",
            "building_geom": "JSON"}'))
        FROM objects
    ),
    typed AS (
        SELECT msg_no, received_at AT TIME ZONE 'UTC' AS received_at, doc IS NOT NULL AS readable,
            CASE WHEN json_type(COLUMNS('event_|building_')) IN ('VARCHAR', 'BIGINT', 'UBIGINT')
                THEN json_extract_string(COLUMNS('event_|building_'), '$') END,
            CASE WHEN regexp_matches(COLUMNS('fire_|temperature|wind|humidity'), '^-?\d')
                THEN COLUMNS('fire_|temperature|wind|humidity')::DOUBLE END
        FROM fields
    ),
    ${moments}
    SELECT * FROM timed
)
