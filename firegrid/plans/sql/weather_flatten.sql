WITH
${weather},
observations AS (
    SELECT response_no, temperature_f, humidity_percent, wind_speed_mph, wind_direction_deg,
        local_time,
        CASE WHEN regexp_full_match(local_time, '\d{4}-\d\d-\d\dT\d\d:\d\d')
            THEN try_strptime(local_time, '%Y-%m-%dT%H:%M') - to_seconds(offset_s) END
                AS observed_at
    FROM weather WHERE complete
)
SELECT *
FROM (SELECT response_no, latitude, longitude, complete FROM weather)
LEFT JOIN observations USING (response_no)
