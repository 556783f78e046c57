WITH
${alerts},
${sent_alerts},
versions AS (
    SELECT * EXCLUDE (source) FROM alerts
    UNION ALL BY NAME
    SELECT * EXCLUDE (readable, event_time, moment, received_at),
        moment AS event_time, received_at AS ingestion_ts
    FROM sent_alerts WHERE event_id IS NOT NULL AND building_name IS NOT NULL
)
SELECT * EXCLUDE (msg_no) FROM versions
QUALIFY row_number() OVER (PARTITION BY event_id, building_name ORDER BY msg_no DESC NULLS LAST) = 1
