WITH
${sent_events}
SELECT msg_no,
    if(readable, [field FOR field IN [
        if(moment IS NOT NULL, NULL, 'event_time'),
        if(event_id != '', NULL, 'event_id'),
        if(sensor_id != '', NULL, 'sensor_id'),
        if(abs(latitude) < 90, NULL, 'latitude'),
        if(abs(longitude) <= 180, NULL, 'longitude'),
        if(temperature IS NOT NULL, NULL, 'temperature'),
        if(is_fire IS NOT NULL, NULL, 'is_fire')
    ] IF field IS NOT NULL], ['unreadable']) AS problems,
    len(problems) = 0 AS accepted
FROM sent_events
