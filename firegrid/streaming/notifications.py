"""Throttle alerts to at most one notification per building per hour.

Whether an alert triggers a notification depends on the previous notification, so a building's
alerts must be processed in order. A stateful operator would send them all to one task. Instead,
they are split into bounded chunks (*runs*), and runs entirely within a cooldown are skipped: a hot
building key costs one extra pass per notification, regardless of its alert count.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    inline,
    sha1,
    sort_array,
    struct,
    unhex,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from firegrid.functions.timestamps import HOUR_S, MICROS_PER_SECOND
from firegrid.operators.frames import union_all
from firegrid.operators.running import SLICE_ROWS, row_position, with_running_aggregates
from firegrid.plans.alert_topic import decode_alerts
from firegrid.schemas import ALERT_KEY, to_ddl
from firegrid.sources.append_table import AppendTable
from firegrid.sources.keyed_table import KeyedTable
from firegrid.sources.storage import materialize, create_scratch_dir
from firegrid.streaming.replay import replay_in_order, create_replay_settings
from firegrid.streaming.runtime import StreamSettings, start_stream

COOLDOWN_S = HOUR_S

NOTIFICATION_SCHEMA = {
    "msg_no": "bigint",
    "received_at": "timestamp",
    "event_id": "string",
    "building_name": "string",
    "notification_no": "bigint",
    "held_before": "bigint",
}
COOLDOWN_STATE_SCHEMA = {
    "building": "binary",
    "due": "bigint",
    "sent": "bigint",
    "held": "bigint",
}
"""Per-building cooldown expiry in epoch microseconds, with sent and suppressed counts."""


class ThrottleResult(NamedTuple):
    """Notifications for a batch of alerts and the updated cooldown state of its buildings."""

    notifications: DataFrame
    waits: DataFrame


def parse_building_alerts(messages: DataFrame) -> DataFrame:
    """Decode alerts with a non-null geometry, hashing its exact text into the ``building`` key."""
    alerts = decode_alerts(
        messages, dict.fromkeys([*ALERT_KEY, "building_geom"], "string")
    )
    return alerts.filter("building_geom IS NOT NULL").select(
        unhex(sha1("building_geom")).alias("building"),
        "msg_no",
        "received_at",
        *ALERT_KEY,
    )


def throttle_alerts(
    alerts: DataFrame,
    cooldowns: DataFrame,
    quiet_s: int = COOLDOWN_S,
    run_length: int = SLICE_ROWS,
) -> ThrottleResult:
    """Throttle a batch from :func:`parse_building_alerts`, resuming from ``cooldowns``."""
    numbered = with_running_aggregates(
        alerts, ["building"], ["msg_no"], {"turn": row_position()}, run_length
    )
    alert_struct = struct("turn", "msg_no", "received_at", *ALERT_KEY)
    runs = numbered.groupBy("building", expr(f"turn div {run_length} AS run")).agg(
        sort_array(collect_list(alert_struct)).alias("alerts"),
        F.max(unix_micros("received_at")).alias("until"),
        count("*").alias("size"),
    )
    runs = materialize(runs, "runs")
    pending_states = (
        runs.groupBy("building")
        .agg(
            collect_list(struct("run", "until")).alias("runs"),
            F.sum("size").alias("turns"),
        )
        .join(cooldowns, "building", "left")
        .fillna({"due": -(2**62), "sent": 0, "held": 0})
        .selectExpr("building", "runs", "turns", "due", "sent", "-held AS last_turn")
    )
    next_run = expr("array_min(filter(runs, _run -> _run.until >= due)).run")
    pass_results = []
    while not (pass_results and pending_states.isEmpty()):
        pass_input = pending_states.withColumn("run", next_run).join(
            runs, ["building", "run"], "left"
        )
        pass_results.append(materialize(_walk(pass_input, quiet_s), "walk"))
        pending_states = pass_results[-1].filter(next_run.isNotNull())

    all_states = union_all(pass_results)
    final_states = all_states.filter(next_run.isNull()).withColumn(
        "held", expr("turns - last_turn")
    )
    return ThrottleResult(
        all_states.select(inline("notified")),
        final_states.select(*COOLDOWN_STATE_SCHEMA),
    )


def _walk(states: DataFrame, quiet_s: int) -> DataFrame:
    """Fold each building's ``alerts`` into its state, collecting notifications in ``notified``."""
    empty_array_sql = f"CAST(array() AS array<struct<{to_ddl(NOTIFICATION_SCHEMA)}>>)"
    initial_sql = f"struct(due, sent, last_turn, {empty_array_sql} AS notified)"
    notification_sql = """struct(
        _alert.msg_no, _alert.received_at, _alert.event_id, _alert.building_name,
        _now.sent + 1 AS notification_no, _alert.turn - _now.last_turn - 1 AS held_before)"""
    merge_sql = f"""if(unix_micros(_alert.received_at) < _now.due, _now, struct(
        unix_micros(_alert.received_at) + {quiet_s * MICROS_PER_SECOND} AS due,
        _now.sent + 1 AS sent,
        _alert.turn AS last_turn,
        array_append(_now.notified, {notification_sql}) AS notified))"""
    fold_sql = f"aggregate(coalesce(alerts, array()), {initial_sql}, (_now, _alert) -> {merge_sql})"
    return states.selectExpr("building", "runs", "turns", f"inline(array({fold_sql}))")


def start_notifications(
    messages: DataFrame,
    output: str,
    settings: StreamSettings,
    quiet_s: int = COOLDOWN_S,
) -> StreamingQuery:
    """Append each notification for a stream of alert messages to ``output``, exactly once.

    Per-building cooldown state is persisted alongside the checkpoint.
    """
    spark = messages.sparkSession
    settings = settings.pinned(messages.sparkSession)
    output_table = AppendTable(spark, output, NOTIFICATION_SCHEMA)
    state_table = KeyedTable(
        spark, settings.state_path("waits"), COOLDOWN_STATE_SCHEMA, ["building"]
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        alerts = materialize(batch_df, "alerts")
        throttled = throttle_alerts(
            alerts, state_table.read(alerts.select("building").distinct()), quiet_s
        )
        output_table.append(throttled.notifications, batch_label)
        state_table.upsert(throttled.waits, batch_label, unique=True)

    return start_stream(parse_building_alerts(messages), process_batch, settings)


def facility_notification_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the alert messages and return the notifications with their suppressed alert counts."""
    messages = replay_in_order(spark, data_dir, "alert_messages")
    output = create_scratch_dir(spark, "notifications")
    start_notifications(
        messages, output, create_replay_settings(spark)
    ).awaitTermination()
    return AppendTable(spark, output, NOTIFICATION_SCHEMA).read()
