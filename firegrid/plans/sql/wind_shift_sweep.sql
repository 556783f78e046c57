WITH RECURSIVE
${events},
latest AS (
    SELECT * FROM fires WHERE starts_with(sensor_id, 'sensor_') AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY event_time DESC, arrival_no DESC) = 1
),
origins AS (
    SELECT *, [arrival_no, wind_direction_deg] AS id
    FROM (
        SELECT sensor_id, arrival_no, latitude, longitude, 25::DOUBLE AS wind_speed_mph,
            unnest(range(0, 360, 45))::INT AS wind_direction_deg
        FROM latest
    )
),
${cones},
${facility_shapes},
${zone_hits}
SELECT sensor_id, wind_direction_deg AS wind_from_deg, arrival_no, count(shape_id) AS facilities,
    row_number() OVER (PARTITION BY sensor_id ORDER BY count(shape_id) DESC, wind_direction_deg) = 1
        AS worst
FROM origins LEFT JOIN hits ON zone_id = id GROUP BY sensor_id, wind_direction_deg, arrival_no
