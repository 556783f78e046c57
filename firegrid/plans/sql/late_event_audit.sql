WITH
${events},
judged AS (
    SELECT sensor_id, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay_s,
        event_time < max(event_time) OVER (PARTITION BY sensor_id ORDER BY arrival_no) AS overtaken,
        count(event_id) OVER (PARTITION BY sensor_id, event_id ORDER BY arrival_no) > 1 AS repeated
    FROM events WHERE sensor_id IS NOT NULL
)
SELECT sensor_id, count(*) AS readings, count(*) FILTER (delay_s IS NULL) AS no_time,
    count(*) FILTER (delay_s < 0) AS ahead, count(*) FILTER (delay_s > 30) AS late,
    count(*) FILTER (overtaken) AS out_of_order, count(*) FILTER (repeated) AS repeats,
    max(delay_s) AS max_delay_s
FROM judged GROUP BY sensor_id
