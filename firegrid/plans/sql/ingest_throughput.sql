WITH
arrivals AS (
    SELECT 'fire_messages' AS topic, epoch_us(received_at) AS us FROM fire_messages
    UNION ALL
    SELECT 'alert_messages', epoch_us(received_at) FROM alert_messages
),
rated AS (SELECT *, count(*) OVER (PARTITION BY topic, us // 1000000) AS rate FROM arrivals)
SELECT topic, count(*) AS messages, (max(us) - min(us)) / 1e6 AS elapsed_s,
    messages / nullif(elapsed_s, 0) AS avg_per_s, max(rate) AS peak_per_s,
    make_timestamp(first(us ORDER BY rate DESC, us) // 1000000 * 1000000) AS peak_second,
    peak_per_s > 1000 AS meets_target
FROM rated GROUP BY topic
