WITH
${events},
${hotspots},
forecasts AS (
    SELECT *, 500 * (1 + 0.1 * wind_speed_mph) / 6378137 * 180 / pi() AS d,
        sin(radians(wind_direction_deg + 30)) AS right_x, cos(radians(wind_direction_deg + 30)) AS right_y,
        sin(radians(wind_direction_deg - 30)) AS left_x, cos(radians(wind_direction_deg - 30)) AS left_y
    FROM fires
    WHERE event_time IS NOT NULL AND wind_direction_deg IS NOT NULL AND wind_speed_mph > 0
        AND NOT (event_id LIKE 'sim_%' OR event_id LIKE 'stress_test_%')
),
-- The detection lies `a` times the right and `b` times the left side of the upwind cone away.
paired AS (
    SELECT arrival_no, (seen.longitude - fire.longitude) * cos(radians(fire.latitude)) / d AS x,
        (seen.latitude - fire.latitude) / d AS y,
        (x * left_y - y * left_x) / sin(radians(60)) AS a,
        (y * right_x - x * right_y) / sin(radians(60)) AS b
    FROM forecasts AS fire JOIN detections AS seen
        ON acquired_at > event_time AND acquired_at <= event_time + INTERVAL 24 HOUR
    WHERE x * x + y * y <= 1
)
SELECT event_time::DATE AS day, count(DISTINCT forecasts.arrival_no) AS fires,
    count(DISTINCT paired.arrival_no) AS followed, count(a) AS pairs,
    count(*) FILTER (a <= 0 AND b <= 0 AND a + b >= -1) AS downwind,
    count(*) FILTER (a >= 0 AND b >= 0 AND a + b <= 1) AS upwind,
    downwind / nullif(pairs, 0) AS hit_rate
FROM forecasts LEFT JOIN paired ON forecasts.arrival_no = paired.arrival_no GROUP BY day
