WITH
${hotspots}
SELECT acquired_at::DATE AS acquired_on, floor((longitude + 180) / (360 / 4096))::INT AS cell_x,
    floor((latitude + 90) / (360 / 4096))::INT AS cell_y, count(*) AS detections,
    sum(frp) AS total_frp, max(frp) AS max_frp, max(brightness) AS max_brightness,
    first(detection_id ORDER BY frp DESC NULLS LAST, detection_id) AS strongest_id
FROM detections GROUP BY ALL
