WITH RECURSIVE
${hotspots},
links AS MATERIALIZED (
    SELECT a.detection_id AS src, b.detection_id AS dst
    FROM detections a JOIN detections b
        ON b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
    WHERE abs(epoch(a.acquired_at) - epoch(b.acquired_at)) <= 86400
        AND 2 * 6378137 * asin(least(1, sqrt(sin(radians(b.latitude - a.latitude) / 2) ** 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
                * sin(radians(b.longitude - a.longitude) / 2) ** 2))) <= 750
),
reached (detection_id, root) AS (
    SELECT src, src FROM links GROUP BY src HAVING src = min(dst)
    UNION
    SELECT dst, root FROM reached JOIN links ON src = detection_id
)
SELECT detection_id, complex_id, count(*) OVER complex AS complex_size,
    min(acquired_at) OVER complex AS started_at, max(acquired_at) OVER complex AS last_seen_at
FROM detections
JOIN (SELECT detection_id, min(root) AS complex_id FROM reached GROUP BY ALL) USING (detection_id)
WINDOW complex AS (PARTITION BY complex_id)
