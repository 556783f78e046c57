-- The latency in milliseconds of the 500 alerts that were ingested last.
recent AS (
    SELECT epoch_us(ingestion_ts) // 1000 - epoch_us(event_time) // 1000 AS ms
    FROM alerts_live ORDER BY ingestion_ts DESC, event_id, building_name LIMIT 500
)
