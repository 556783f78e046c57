WITH
${elements}
SELECT response_no, element_no, element_type, id, lat, lon,
    CASE
        WHEN element_type IN ('node', 'way', 'relation') AND regexp_matches(amenity,
            'hospital|clinic|doctors|school|college|university|fire_station|police|pharmacy')
            THEN 'amenity'
        WHEN element_type IN ('node', 'way')
            AND regexp_matches(emergency, 'hospital|ambulance_station|fire_station')
                THEN 'emergency'
        WHEN element_type IN ('node', 'way')
            AND regexp_matches(building, 'hospital|school|university|college|clinic|fire_station')
            THEN 'building'
    END AS rule
FROM elements
WHERE lat BETWEEN 32.5 AND 42.1 AND lon BETWEEN -124.5 AND -114.1 AND rule IS NOT NULL
