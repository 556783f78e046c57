WITH RECURSIVE
${city_steps},
buildings AS (SELECT * FROM city_steps JOIN facilities USING (facility_id) WHERE steps <= 10),
${categories}
SELECT city_id, category, count(*) AS facilities,
    sum(count(*)) OVER (PARTITION BY city_id)::BIGINT AS view_total,
    row_number() OVER (PARTITION BY city_id ORDER BY count(*) DESC, category)::INT AS place
FROM categorised GROUP BY city_id, category
