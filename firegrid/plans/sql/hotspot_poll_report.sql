WITH
${hotspots},
firsts AS (
    SELECT row_no, confidence = 'low' AS is_low FROM identified
    QUALIFY row_no = min(row_no) OVER (PARTITION BY event_id)
)
SELECT polled_at, count(*) AS delivered, count(*) - count(identified.row_no) AS unusable,
    count(identified.row_no) - count(is_low) AS repeated,
    count(*) FILTER (is_low) AS low_confidence, count(*) FILTER (NOT is_low) AS published
FROM hotspots LEFT JOIN identified USING (row_no, polled_at) LEFT JOIN firsts USING (row_no)
GROUP BY polled_at
