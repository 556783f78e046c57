WITH
${events},
origins AS (SELECT * FROM fires),
${cones}
SELECT arrival_no, length_m, bearing - 360 * floor(bearing / 360) AS travel_deg,
    right_lon, right_lat, left_lon, left_lat,
    'POLYGON ((' || array_to_string([array_to_string(p, ' ') FOR p IN ring], ', ') || '))'
        AS cone_wkt
FROM zones
