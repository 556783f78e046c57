WITH RECURSIVE
${footprint_shapes},
bent AS (
    SELECT id FROM edges a JOIN edges b USING (id)
    WHERE (a.x2 - a.x1) * (b.y1 - a.y1) != (a.y2 - a.y1) * (b.x1 - a.x1)
),
crossing AS (
    SELECT id FROM edges a JOIN edges b USING (id, polygon_no, ring_no)
    WHERE sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
            * sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) < 0
        AND sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
            * sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) < 0
),
originals AS (SELECT id, min(id) OVER (PARTITION BY shape) AS original FROM shapes),
judged AS (
    SELECT footprint_id, original,
        CASE
            WHEN geometry IS NULL AND wkt IS NULL THEN 'missing'
            WHEN id IS NULL THEN 'unreadable'
            WHEN id NOT IN (SELECT id FROM bent) THEN 'flat'
            WHEN id IN (SELECT id FROM crossing) THEN 'self_crossing'
            WHEN original < id THEN 'copy'
        END AS problem
    FROM footprints LEFT JOIN originals ON id = footprint_id
)
SELECT footprint_id, problem, if(problem = 'copy', original, NULL) AS copy_of
FROM judged WHERE problem IS NOT NULL
