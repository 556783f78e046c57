-- The shapes of the facilities.
stored AS (SELECT facility_id AS id, geometry, NULL::VARCHAR AS wkt FROM facilities),
${stored_shapes}
