WITH
${events},
${weather},
readings AS (
    SELECT *, [floor((longitude + 180) / (360 / 4096)), floor((latitude + 90) / (360 / 4096))] AS cell
    FROM events
    WHERE NOT is_fire AND abs(latitude) < 90 AND abs(longitude) <= 180 AND event_time IS NOT NULL
        AND temperature IS NOT NULL AND starts_with(sensor_id, 'sensor_')
),
baselines AS (
    SELECT arrival_no, (temperature_f - 32) / 1.8 AS baseline,
        abs(epoch_us(event_time) - epoch_us(fetched_at)) AS gap
    FROM readings JOIN weather USING (cell) WHERE complete AND gap <= 3600e6
    QUALIFY row_number() OVER (PARTITION BY arrival_no ORDER BY gap, response_no DESC) = 1
),
medians AS (
    SELECT sensor_id, count(*) AS readings, count(baseline) AS compared,
        median(temperature - baseline) AS celsius,
        median((temperature - 32) / 1.8 - baseline) AS fahrenheit
    FROM readings LEFT JOIN baselines USING (arrival_no) GROUP BY sensor_id
)
SELECT sensor_id, readings, compared,
    CASE WHEN abs(fahrenheit) < abs(celsius) THEN 'fahrenheit' WHEN compared > 0 THEN 'celsius' END
        AS unit,
    round(if(unit = 'celsius', celsius, fahrenheit), 3) AS offset_c
FROM medians
