WITH
${hotspots}
SELECT event_id, row_no, polled_at, latitude, longitude, confidence FROM identified
WINDOW detection AS (PARTITION BY event_id)
QUALIFY min(polled_at) OVER detection >= TIMESTAMP '2026-08-10 12:00:00'
    AND row_no = min(row_no) OVER detection
