-- The alert store with UTC times and finite numbers; `feeds` ranks each alert in its two feeds.
alerts AS (
    SELECT event_id, event_time AT TIME ZONE 'UTC' AS event_time,
        CASE WHEN isfinite(COLUMNS('fire_|temperature|wind|humidity'))
            THEN COLUMNS('fire_|temperature|wind|humidity') END,
        building_name, building_type, building_geom,
        ingestion_ts AT TIME ZONE 'UTC' AS ingestion_ts,
        if(event_id LIKE 'sim_%' OR event_id LIKE 'stress_test_%', 'sim', 'live') AS source
    FROM alerts_live
),
feeds AS (
    SELECT *, row_number() OVER (
        PARTITION BY source ORDER BY event_time DESC NULLS LAST, event_id, building_name
    )::INT AS place
    FROM (SELECT * FROM alerts UNION ALL SELECT * REPLACE ('all' AS source) FROM alerts)
)
