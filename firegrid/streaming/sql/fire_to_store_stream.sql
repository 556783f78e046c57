WITH RECURSIVE
${raised_alerts}
SELECT event_id, moment AS event_time, fire_lat, fire_lon, temperature, wind_speed_mph,
    wind_direction_deg, humidity_percent, building_name, building_type, building_geom,
    received_at AS ingestion_ts
FROM raised WHERE event_id IS NOT NULL AND building_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id, building_name
    ORDER BY msg_no DESC, building_type DESC NULLS LAST, building_geom DESC) = 1
