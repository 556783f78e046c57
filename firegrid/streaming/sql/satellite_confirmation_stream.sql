WITH
${events},
${hotspots}
SELECT arrival_no, detection_id,
    2 * 6378137 * asin(least(1, sqrt(sin(radians(d.latitude - f.latitude) / 2) ** 2
        + cos(radians(f.latitude)) * cos(radians(d.latitude))
            * sin(radians(d.longitude - f.longitude) / 2) ** 2))) AS distance_m,
    (epoch_us(acquired_at) - epoch_us(event_time)) / 1e6 AS lead_s
FROM fires f JOIN detections d ON d.latitude BETWEEN f.latitude - 0.01 AND f.latitude + 0.01
WHERE starts_with(sensor_id, 'sensor_') AND distance_m <= 1000 AND abs(lead_s) <= 6 * 3600
