WITH RECURSIVE
${sent_alerts},
numbered AS MATERIALIZED (
    SELECT msg_no, received_at, event_id, building_name, building_geom,
        row_number() OVER (PARTITION BY building_geom ORDER BY msg_no) AS turn
    FROM sent_alerts WHERE building_geom IS NOT NULL
),
notified (building_geom, turn, sent_at, notification_no, held_before) AS (
    SELECT building_geom, turn, received_at, 1::BIGINT, 0::BIGINT FROM numbered WHERE turn = 1
    UNION ALL
    SELECT building_geom, min(later.turn), arg_min(received_at, later.turn), notification_no + 1,
        min(later.turn) - notified.turn - 1
    FROM notified JOIN numbered later USING (building_geom)
    WHERE later.turn > notified.turn AND received_at >= sent_at + INTERVAL 60 MINUTE
    GROUP BY building_geom, notified.turn, notification_no
)
SELECT msg_no, received_at, event_id, building_name, notification_no, held_before
FROM notified JOIN numbered USING (building_geom, turn)
