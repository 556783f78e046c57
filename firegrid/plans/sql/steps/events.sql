-- The event history with UTC times and finite numbers, and its fires at valid positions.
events AS (
    SELECT arrival_no, event_id, sensor_id, is_fire,
        received_at AT TIME ZONE 'UTC' AS received_at,
        event_time AT TIME ZONE 'UTC' AS event_time,
        CASE WHEN isfinite(COLUMNS('itude|temperature|wind|humidity'))
            THEN COLUMNS('itude|temperature|wind|humidity') END
    FROM fire_events
),
fires AS (SELECT * FROM events WHERE is_fire AND abs(latitude) < 90 AND abs(longitude) <= 180)
