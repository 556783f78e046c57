-- The shapes of the stored footprints.
stored AS (SELECT footprint_id AS id, geometry, wkt FROM footprints),
${stored_shapes}
