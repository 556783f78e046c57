WITH
${alerts},
${sent_alerts},
winners AS (
    SELECT *, count(*) OVER pair AS deliveries FROM sent_alerts
    WHERE event_id IS NOT NULL AND building_name IS NOT NULL
    WINDOW pair AS (PARTITION BY event_id, building_name)
    QUALIFY msg_no = max(msg_no) OVER pair
)
SELECT event_id, building_name, msg_no, deliveries,
    CASE
        WHEN a.ingestion_ts IS NULL THEN 'insert'
        WHEN (w.moment, w.fire_lat, w.fire_lon, w.temperature, w.wind_speed_mph,
            w.wind_direction_deg, w.humidity_percent, w.building_type, w.building_geom)
        IS NOT DISTINCT FROM (a.event_time, a.fire_lat, a.fire_lon, a.temperature, a.wind_speed_mph,
            a.wind_direction_deg, a.humidity_percent, a.building_type, a.building_geom)
        THEN 'refresh'
        ELSE 'update'
    END AS action,
    received_at AS ingestion_ts, a.ingestion_ts AS previous_ingestion_ts
FROM winners w LEFT JOIN alerts a USING (event_id, building_name)
