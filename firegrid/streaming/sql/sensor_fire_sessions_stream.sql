WITH
${events},
readings AS (
    SELECT *, event_time > INTERVAL 30 MINUTE
        + lag(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) AS after_gap
    FROM events WHERE is_fire AND starts_with(sensor_id, 'sensor_') AND event_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY sensor_id ORDER BY event_time)
        AS episode
    FROM readings
)
SELECT sensor_id, min(event_time) AS first_time, max(event_time) AS last_time,
    count(*) AS readings, max(temperature) AS peak_temperature
FROM numbered GROUP BY sensor_id, episode
