WITH
${alerts}
SELECT * EXCLUDE (source),
    if(ingestion_ts < TIMESTAMP '2026-08-15' - INTERVAL 7 DAY, 'archive', 'live') AS tier,
    if(tier = 'archive', '2026_08_15', NULL) AS archive_label
FROM alerts
