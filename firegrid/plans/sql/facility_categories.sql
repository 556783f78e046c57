WITH
buildings AS (SELECT facility_id, building_type FROM facilities),
${categories}
SELECT * FROM categorised
