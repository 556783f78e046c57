-- The rows of `buildings` with the category of their `building_type`.
categorised AS (
    SELECT *, CASE
        WHEN regexp_matches(building_type, '(?i)(^|\PL)(hospital|clinic|doctors|pharmacy'
            || '|ambulance station|nursing home|dentist|veterinary)') THEN 'Medical'
        WHEN regexp_matches(building_type, '(?i)(^|\PL)(school|college|university|kindergarten'
            || '|day care|childcare)') THEN 'Education'
        WHEN regexp_matches(building_type, '(?i)(^|\PL)(fire station|police|emergency response)')
            THEN 'Emergency'
        ELSE 'Civic/Other' END AS category
    FROM buildings
)
