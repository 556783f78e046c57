WITH RECURSIVE
${footprint_shapes},
spots AS MATERIALIZED (
    SELECT row_number() OVER () AS spot_id, lon, lat, coalesce(type, 'Unknown') AS type FROM pois
),
${point_hits},
matches AS (
    SELECT *, count(shape_id) OVER (PARTITION BY spot_id) AS holders,
        isfinite(lat + lon) IS TRUE AS placed
    FROM spots LEFT JOIN contained USING (spot_id)
)
SELECT type, count(DISTINCT spot_id) AS points,
    count(DISTINCT spot_id) FILTER (NOT placed) AS no_position,
    count(DISTINCT spot_id) FILTER (holders > 0) AS matched,
    count(DISTINCT spot_id) FILTER (placed AND holders = 0) AS unmatched,
    count(DISTINCT spot_id) FILTER (holders > 1) AS in_several,
    count(DISTINCT shape_id) AS buildings, matched / points AS match_rate
FROM matches GROUP BY type
