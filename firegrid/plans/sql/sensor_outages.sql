WITH
${events},
silences AS (
    SELECT sensor_id, event_time AS silent_from, max(event_time) OVER () AS history_end,
        lead(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) AS next_time
    FROM events WHERE starts_with(sensor_id, 'sensor_') AND event_time IS NOT NULL
)
SELECT sensor_id, silent_from, coalesce(next_time, history_end) AS silent_until,
    (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 / 3600 AS hours,
    next_time IS NULL AS still_silent
FROM silences WHERE hours > 12
