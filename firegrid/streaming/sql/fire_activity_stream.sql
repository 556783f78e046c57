WITH
${events},
windowed AS (
    SELECT *,
        time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM events
    WHERE abs(latitude) < 90 AND abs(longitude) <= 180
        AND received_at <= event_time + INTERVAL 2 HOUR
)
SELECT window_start, floor((longitude + 180) / (360 / 1024))::INT AS cell_x,
    floor((latitude + 90) / (360 / 1024))::INT AS cell_y, count(*) AS readings,
    count(*) FILTER (is_fire) AS fires, max(wind_speed_mph) FILTER (is_fire) AS max_wind_mph
FROM windowed GROUP BY 1, 2, 3 HAVING bool_or(is_fire)
