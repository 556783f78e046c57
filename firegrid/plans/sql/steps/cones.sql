-- The wind cone of each row of `origins`, as `zones` with a closed `ring`.
zones AS (
    SELECT *, 500 * (1 + 0.1 * coalesce(wind_speed_mph, 0)) AS length_m,
        coalesce(wind_direction_deg, 0) + 180 AS bearing,
        length_m / 6378137 * 180 / pi() AS reach,
        longitude + reach * sin(radians(bearing + 30)) / cos(radians(latitude)) AS right_lon,
        latitude + reach * cos(radians(bearing + 30)) AS right_lat,
        longitude + reach * sin(radians(bearing - 30)) / cos(radians(latitude)) AS left_lon,
        latitude + reach * cos(radians(bearing - 30)) AS left_lat,
        [[longitude, latitude], [right_lon, right_lat], [left_lon, left_lat], [longitude, latitude]]
            AS ring
    FROM origins
)
