WITH
${alerts}
SELECT source, count(event_id) AS alerts, count(DISTINCT event_id) AS events,
    count(DISTINCT nullif(building_name, '')) AS building_names
FROM (VALUES ('all'), ('live'), ('sim')) AS sources (source) LEFT JOIN feeds USING (source)
GROUP BY source
