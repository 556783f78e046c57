"""Alert message serialization, deserialization and topic-level checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by

from firegrid.functions.timestamps import parse_iso
from firegrid.operators.json_objects import decode_object, encode_object
from firegrid.schemas import (
    ALERT_KEY,
    ALERT_PAYLOAD_SCHEMA,
    STORED_ALERT_SCHEMA,
    ColumnTypes,
)
from firegrid.sources.files import read_table, repartition_small_scan, table_path
from firegrid.sources.topics import open_topic

PUBLISHED_ALERT_FIELDS = {
    **ALERT_PAYLOAD_SCHEMA,
    "sensor_id": "string",
    "facility_id": "bigint",
}
"""Fields published by the risk jobs: the stored fields plus the matched sensor and facility ids."""


def alert_messages(alerts: DataFrame) -> DataFrame:
    """Encode one message per alert, keyed by event so the broker preserves per-event ordering."""
    return alerts.select(
        "msg_no",
        "received_at",
        col("event_id").alias("msg_key"),
        encode_object(*PUBLISHED_ALERT_FIELDS).alias("payload"),
    )


def decode_alerts(
    messages: DataFrame, fields: ColumnTypes = ALERT_PAYLOAD_SCHEMA
) -> DataFrame:
    """Decode each message into ``msg_no``, ``received_at``, ``readable`` and the alert fields."""
    decoded = decode_object(messages, "payload", fields, "alert")
    return decoded.selectExpr(
        "msg_no", "received_at", "alert IS NOT NULL AS readable", "alert.*"
    )


def to_store_rows(messages: DataFrame) -> DataFrame:
    """Convert messages to alert store rows with ``msg_no``, dropping those with a null key field.

    Uses ``received_at`` as ``ingestion_ts`` so that replays are idempotent.
    """
    return (
        decode_alerts(messages)
        .dropna(subset=ALERT_KEY)
        .withColumns(
            {"event_time": parse_iso("event_time"), "ingestion_ts": col("received_at")}
        )
        .select(*STORED_ALERT_SCHEMA, "msg_no")
    )


def summarise_topic(messages: DataFrame) -> DataFrame:
    """Return one row of message and alert counts; ``operational`` is true if there are any alerts."""
    return decode_alerts(messages, dict.fromkeys(ALERT_KEY, "string")).selectExpr(
        "count(*) AS messages",
        "count_if(readable) AS alerts",
        "count_if(NOT readable) AS unreadable",
        "count_if(readable AND building_name IS NULL) AS unnamed",
        "count(DISTINCT event_id) AS events",
        "min(received_at) AS first_received",
        "max(received_at) AS last_received",
        "count_if(readable) > 0 AS operational",
    )


def find_key_collisions(messages: DataFrame) -> DataFrame:
    """Find store keys shared by multiple buildings, with the geometry from each key's last write."""
    fields = [*ALERT_KEY, "building_geom"]
    return (
        decode_alerts(messages, dict.fromkeys(fields, "string"))
        .dropna(subset=fields)
        .groupBy(*fields)
        .agg(count("*").alias("messages"), F.max("msg_no").alias("last_msg_no"))
        .groupBy(*ALERT_KEY)
        .agg(
            F.sum("messages").alias("messages"),
            count("*").alias("buildings"),
            (count("*") - 1).alias("hidden"),
            max_by("building_geom", "last_msg_no").alias("surviving_geom"),
        )
        .filter("buildings > 1")
    )


def replay_alerts(spark: SparkSession, topic: str) -> DataFrame:
    """Replay an alert topic from the start and summarise it without affecting the sink's progress."""
    return summarise_topic(repartition_small_scan(open_topic(spark, topic).replay()))


def alert_topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the live system produced alerts, and how many."""
    return replay_alerts(spark, table_path(data_dir, "alert_messages"))


def alert_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys where different buildings with the same name map to one stored alert."""
    return find_key_collisions(
        repartition_small_scan(read_table(spark, data_dir, "alert_messages"))
    )
