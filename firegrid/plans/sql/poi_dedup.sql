SELECT id, lat, lon, type, name, count(*) OVER (PARTITION BY id, lat, lon) AS copies
FROM pois WHERE isfinite(lat) AND isfinite(lon)
QUALIFY row_number() OVER (
    PARTITION BY id, lat, lon
    ORDER BY coalesce(name, '') IN ('', 'Unknown'), name NULLS LAST, type NULLS LAST) = 1
