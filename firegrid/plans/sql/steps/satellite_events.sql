-- `enriched`: a fire event, with its weather, for each detection that was first seen as confident.
${hotspots},
places AS (
    SELECT event_id, polled_at AS event_time, 'nasa_viirs_' || confidence AS sensor_id,
        latitude, longitude
    FROM identified
    QUALIFY row_no = min(row_no) OVER (PARTITION BY event_id) AND confidence != 'low'
),
${local_weather}
