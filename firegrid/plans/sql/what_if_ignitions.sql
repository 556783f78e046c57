WITH RECURSIVE
places AS (
    SELECT city_id, latitude, longitude, TIMESTAMP '9999-01-01' AS event_time FROM cities
    WHERE abs(latitude) < 90 AND abs(longitude) <= 180
),
${local_weather},
origins AS (SELECT city_id AS id, * FROM enriched),
${cones},
${facility_shapes},
${zone_hits}
SELECT city_id, temperature, humidity_percent, wind_speed_mph, wind_direction_deg, used_defaults,
    count(shape_id) AS facilities_at_risk,
    coalesce(list(shape_id ORDER BY shape_id) FILTER (shape_id IS NOT NULL), []) AS facility_ids
FROM origins LEFT JOIN hits ON zone_id = id GROUP BY ALL
