WITH RECURSIVE
${alerts},
${city_steps},
buildings AS (SELECT * FROM city_steps JOIN facilities USING (facility_id) WHERE steps <= 10),
${categories}
SELECT city_id, facility_id, building_type, building_name, category,
    (building_name != '' AND building_name IN (
        SELECT building_name FROM feeds WHERE source = 'all' AND place <= 500)) IS TRUE AS at_risk
FROM categorised
