WITH
${events},
places AS (
    SELECT arrival_no, event_time, latitude, longitude FROM fires WHERE event_time IS NOT NULL
),
${local_weather}
SELECT arrival_no, response_no, (epoch_us(event_time) - epoch_us(fetched_at)) / 1e6 AS age_s,
    temperature AS temperature_f, humidity_percent, wind_speed_mph, wind_direction_deg,
        used_defaults
FROM enriched
