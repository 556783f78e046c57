WITH
${alerts},
origins AS (
    SELECT *, fire_lat AS latitude, fire_lon AS longitude FROM feeds
    WHERE source = 'all' AND place <= 500 AND fire_lat != 0 AND fire_lon != 0
        AND abs(fire_lat) < 90 AND abs(fire_lon) <= 180
),
${cones}
SELECT event_id, building_name, fire_lat, fire_lon, right_lon, right_lat, left_lon, left_lat, ring
FROM zones
