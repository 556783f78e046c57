WITH
${sent_alerts}
SELECT time_bucket(INTERVAL 5 MINUTE, moment) AS window_start,
    if(event_id LIKE 'sim_%' OR event_id LIKE 'stress_test_%', 'sim', 'live') AS source,
    count(*) AS alerts, avg(epoch_us(received_at) - epoch_us(moment)) / 1e6 AS avg_latency_s,
    max(epoch_us(received_at) - epoch_us(moment)) / 1e6 AS max_latency_s,
    avg_latency_s < 30 AS meets_target
FROM sent_alerts WHERE event_id IS NOT NULL AND moment IS NOT NULL GROUP BY 1, 2
