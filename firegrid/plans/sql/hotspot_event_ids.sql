WITH
${hotspots}
SELECT event_id, identity, min(row_no) AS first_row_no,
    arg_min(polled_at, row_no) AS first_polled_at, arg_min(confidence, row_no) AS confidence,
    count(*) AS times_seen, arg_min(confidence, row_no) != 'low' AS publishable
FROM identified GROUP BY event_id, identity
