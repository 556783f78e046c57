WITH
${sent_alerts}
SELECT count(*) AS messages, count(*) FILTER (readable) AS alerts,
    count(*) FILTER (NOT readable) AS unreadable,
    count(*) FILTER (readable AND building_name IS NULL) AS unnamed,
    count(DISTINCT event_id) AS events,
    min(received_at) AS first_received, max(received_at) AS last_received, alerts > 0 AS operational
FROM sent_alerts
