-- The rows of `places` with their cell's last weather by `event_time`, or the defaults.
${weather},
enriched AS (
    SELECT places.*, response_no, fetched_at,
        if(complete, temperature_f, 85) AS temperature,
        if(complete, humidity_percent, 30) AS humidity_percent,
        if(complete, wind_speed_mph, 0) AS wind_speed_mph,
        if(complete, wind_direction_deg, 0) AS wind_direction_deg,
        complete IS NOT TRUE AS used_defaults
    FROM places ASOF LEFT JOIN (
        SELECT * EXCLUDE (latitude, longitude) FROM weather
        QUALIFY response_no = max(response_no) OVER (PARTITION BY cell, fetched_at)
    ) ON cell = [floor((longitude + 180) / (360 / 4096)), floor((latitude + 90) / (360 / 4096))]
        AND event_time >= fetched_at
)
