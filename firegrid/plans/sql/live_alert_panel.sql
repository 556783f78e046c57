WITH
${alerts}
SELECT source, place, event_id, building_name, building_type,
    least(count(*) OVER (PARTITION BY source), 100)::INT AS active_alerts,
    first_value(temperature) OVER feed AS temperature,
    first_value(humidity_percent) OVER feed AS humidity_percent,
    first_value(wind_speed_mph) OVER feed AS wind_speed_mph,
    first_value(wind_direction_deg) OVER feed AS wind_direction_deg
FROM feeds WINDOW feed AS (PARTITION BY source ORDER BY place) QUALIFY place <= 5
