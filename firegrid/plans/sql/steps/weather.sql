-- The weather answers with their four measures, whether all are there, and their cell.
weather AS (
    WITH texts AS (SELECT * EXCLUDE (body), body AS text FROM weather_responses),
    ${json_objects},
    fields AS (
        SELECT * EXCLUDE (doc),
            json_extract(doc, '$.current.time') AS local_time,
            json_extract(doc, '$.utc_offset_seconds') AS offset_s,
            json_extract(doc, '$.current.temperature_2m') AS temperature_f,
            json_extract(doc, '$.current.relative_humidity_2m') AS humidity_percent,
            json_extract(doc, '$.current.wind_speed_10m') AS wind_speed_mph,
            json_extract(doc, '$.current.wind_direction_10m') AS wind_direction_deg
        FROM objects
    ),
    typed AS (
        SELECT response_no, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
            CASE WHEN isfinite(COLUMNS('itude')) THEN COLUMNS('itude') END,
            CASE WHEN json_type(local_time) IN ('VARCHAR', 'BIGINT', 'UBIGINT')
                THEN json_extract_string(local_time, '$') END AS local_time,
            CASE WHEN regexp_matches(COLUMNS('offset|temperature|humidity|wind'), '^-?\d')
                THEN COLUMNS('offset|temperature|humidity|wind')::DOUBLE END
        FROM fields
    )
    SELECT *,
        temperature_f + humidity_percent + wind_speed_mph + wind_direction_deg IS NOT NULL
            AS complete,
        CASE WHEN abs(latitude) < 90 AND abs(longitude) <= 180 THEN
            [floor((longitude + 180) / (360 / 4096)), floor((latitude + 90) / (360 / 4096))]
        END AS cell
    FROM typed
)
