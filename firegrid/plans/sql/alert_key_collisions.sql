WITH
${sent_alerts}
SELECT event_id, building_name, count(*) AS messages, count(DISTINCT building_geom) AS buildings,
    buildings - 1 AS hidden, arg_max(building_geom, msg_no) AS surviving_geom
FROM sent_alerts
WHERE event_id IS NOT NULL AND building_name IS NOT NULL AND building_geom IS NOT NULL
GROUP BY event_id, building_name HAVING buildings > 1
