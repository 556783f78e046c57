-- The satellite feed typed; its distinct `detections`; and its `identified` rows with their ids.
hotspots AS (
    SELECT row_no, polled_at AT TIME ZONE 'UTC' AS polled_at, acq_date, acq_time,
        coalesce(confidence, 'n/a') AS confidence,
        CASE WHEN regexp_full_match(
            COLUMNS('itude|frp|brightness'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(COLUMNS('itude|frp|brightness') AS DOUBLE) END,
        CASE WHEN regexp_full_match(acq_date || ' ' || acq_time, '\d{4}-\d\d-\d\d \d{1,4}')
            THEN try_strptime(acq_date || ' ' || lpad(acq_time, 4, '0'), '%Y-%m-%d %H%M')
        END AS acquired_at
    FROM hotspot_rows
),
located AS (SELECT * FROM hotspots WHERE abs(latitude) < 90 AND abs(longitude) <= 180),
detections AS (
    SELECT row_no AS detection_id, latitude, longitude, acquired_at, frp, brightness
    FROM located WHERE acquired_at IS NOT NULL AND confidence != 'low'
    QUALIFY row_no = min(row_no) OVER (PARTITION BY latitude, longitude, acquired_at)
),
identified AS (
    SELECT *, printf('%.4f_%.4f_%s_%s', latitude, longitude, acq_date, acq_time) AS identity,
        sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode(identity)) AS digest,
        printf('%s-%s-5%s-%x%s-%s', digest[1:8], digest[9:12], digest[14:16],
            8 + ('0x' || digest[17])::INT % 4, digest[18:20], digest[21:32]) AS event_id
    FROM located WHERE acq_date IS NOT NULL AND acq_time IS NOT NULL
)
