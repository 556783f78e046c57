WITH
${alerts},
actions (step, action, loaded) AS (
    VALUES (1, 'read', false), (2, 'create', false), (3, 'load', true), (4, 'create_again', true),
        (5, 'reload', true), (6, 'empty_batch', true), (7, 'clear', false)
)
SELECT step, action, count(event_id) AS alerts, count(DISTINCT event_id) AS events,
    max(event_time) AS newest_event_time
FROM actions LEFT JOIN (SELECT *, true AS loaded FROM alerts) USING (loaded)
GROUP BY step, action
