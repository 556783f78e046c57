WITH
${hotspots}
SELECT row_no, latitude, longitude, frp, acquired_at, confidence,
    CASE
        WHEN row_no NOT IN (SELECT row_no FROM located) THEN 'bad_position'
        WHEN acquired_at IS NULL THEN 'bad_time'
        WHEN longitude NOT BETWEEN -124 AND -114 OR latitude NOT BETWEEN 32 AND 42 THEN 'outside'
        WHEN confidence = 'low' THEN 'low_confidence'
        ELSE 'ok'
    END AS status
FROM hotspots
