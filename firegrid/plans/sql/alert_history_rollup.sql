WITH
${alerts},
buildings AS (SELECT *, strftime(ingestion_ts, '%Y-%m-%d') AS ingested_on FROM alerts),
${categories}
SELECT coalesce(ingested_on, 'all') AS day, coalesce(c.source, 'all') AS source,
    coalesce(c.category, 'all') AS category, count(*) AS alerts,
    count(DISTINCT event_id) AS events, max(wind_speed_mph) AS max_wind_mph
FROM categorised c GROUP BY ROLLUP (ingested_on, c.source, c.category) HAVING count(*) > 0
