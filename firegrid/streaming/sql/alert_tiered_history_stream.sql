WITH
${alerts},
${sent_alerts},
nights AS (
    SELECT unnest(range(TIMESTAMP '2026-08-13', TIMESTAMP '2026-08-16', INTERVAL 1 DAY)) AS night
),
-- `after_night` is the last retention run before the row was written.
versions AS (
    SELECT DISTINCT * EXCLUDE (source) FROM alerts
    UNION ALL BY NAME
    SELECT * EXCLUDE (readable, event_time, moment, received_at),
        moment AS event_time, received_at AS ingestion_ts,
        (SELECT max(night) FROM nights WHERE night <= received_at) AS after_night
    FROM sent_alerts WHERE event_id IS NOT NULL AND building_name IS NOT NULL
),
fates AS (
    SELECT *, lead(true) OVER written AS replaced, lead(after_night) OVER written AS stayed_until,
        (SELECT min(night) FROM nights WHERE ingestion_ts < night - INTERVAL 7 DAY) AS expiry
    FROM versions
    WINDOW written AS (
        PARTITION BY event_id, building_name ORDER BY after_night NULLS FIRST, msg_no NULLS FIRST
    )
)
SELECT * EXCLUDE (msg_no, after_night, replaced, stayed_until, expiry),
    coalesce(strftime(expiry, '%Y_%m_%d'), 'live') AS stored_in, replaced IS NULL AS is_current
FROM fates WHERE replaced IS NULL OR expiry <= stayed_until
