"""Decode, validate and publish fire event messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    isnotnull,
    lit,
    size,
    when,
)

from firegrid.functions.text import is_ground_sensor
from firegrid.functions.timestamps import format_iso_utc, parse_iso
from firegrid.functions.values import finite_or_null, is_true, is_valid_position
from firegrid.operators.frames import union_all
from firegrid.operators.json_objects import decode_object, encode_object
from firegrid.operators.running import row_position, with_running_aggregates
from firegrid.schemas import EVENT_PAYLOAD_SCHEMA, FIRE_EVENT_SCHEMA
from firegrid.sources.files import read_table, overwrite_parquet, repartition_small_scan
from firegrid.sources.storage import materialize, create_scratch_dir
from firegrid.sources.topics import FolderTopic, Topic

HISTORY_TASK_BYTES = 4 * 1024 * 1024


def filter_located_fires(events: DataFrame) -> DataFrame:
    """Keep the events that report a fire at a valid position."""
    return events.filter(col("is_fire") & is_valid_position())


def fires_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fires with a valid position from the event history in ``data_dir``."""
    return filter_located_fires(
        repartition_small_scan(
            read_table(spark, data_dir, "fire_events"), HISTORY_TASK_BYTES
        )
    )


def decode_events(messages: DataFrame) -> DataFrame:
    """Add a ``readable`` flag and the ten event fields, all null for an unparseable payload."""
    decoded = decode_object(messages, "payload", EVENT_PAYLOAD_SCHEMA, "event")
    return decoded.selectExpr(
        *messages.columns, "event IS NOT NULL AS readable", "event.*"
    )


def typed_events(messages: DataFrame) -> DataFrame:
    """Decode messages into the event history schema, dropping unparseable ones."""
    return _to_event_schema(decode_events(messages).filter("readable"))


def _to_event_schema(decoded: DataFrame) -> DataFrame:
    typed_columns = {"arrival_no": col("msg_no"), "event_time": parse_iso("event_time")}
    return decoded.withColumns(typed_columns).select(*FIRE_EVENT_SCHEMA)


def event_validation_errors() -> Column:
    """Return an array of the required fields that fail validation, or ``["unreadable"]``."""
    rules = {
        "event_time": parse_iso("event_time").isNotNull(),
        "event_id": col("event_id") != "",
        "sensor_id": col("sensor_id") != "",
        "latitude": F.abs("latitude") < 90,
        "longitude": F.abs("longitude") <= 180,
        "temperature": isnotnull("temperature"),
        "is_fire": isnotnull("is_fire"),
    }
    errors = array(*(when(~is_true(rule), field) for field, rule in rules.items()))
    return when(col("readable"), array_compact(errors)).otherwise(lit(["unreadable"]))


def _message_key() -> Column:
    return when(is_ground_sensor(), col("sensor_id"))


def encode_events(events: DataFrame) -> DataFrame:
    """Encode each typed event as a message, keyed by ``sensor_id`` for ground sensors only."""
    payload_columns = {
        "event_time": format_iso_utc("event_time"),
        "latitude": finite_or_null("latitude"),
        "longitude": finite_or_null("longitude"),
    }
    return events.withColumns(payload_columns).select(
        col("arrival_no").alias("msg_no"),
        "received_at",
        _message_key().alias("msg_key"),
        encode_object(*EVENT_PAYLOAD_SCHEMA).alias("payload"),
    )


def validate_messages(
    messages: DataFrame, events_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid messages as typed events and quarantine the rest with their validation errors.

    Returns the validation result of every message, read back from the two tables.
    """
    validated = materialize(
        decode_events(messages)
        .withColumn("problems", event_validation_errors())
        .withColumn("accepted", size("problems") == 0)
        .withColumn("payload", expr("if(accepted, NULL, payload)")),
        "checked",
    )
    accepted = overwrite_parquet(
        _to_event_schema(validated.filter("accepted")), events_path
    )
    rejected = validated.filter("NOT accepted").select(*messages.columns, "problems")
    rejected = overwrite_parquet(rejected, quarantine_path)
    return union_all(
        [
            rejected.selectExpr("msg_no", "problems", "false AS accepted"),
            accepted.selectExpr(
                "arrival_no AS msg_no", "array() AS problems", "true AS accepted"
            ),
        ]
    )


def publish_events(events: DataFrame, topic: Topic) -> None:
    """Publish typed events as JSON messages, preserving arrival order within each key."""
    topic.publish(encode_events(topic.in_order(events, _message_key(), "arrival_no")))


def fire_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every raw event message into the fixed ten-field schema, keeping malformed ones."""
    messages = repartition_small_scan(read_table(spark, data_dir, "fire_messages"))
    return decode_events(messages).select("msg_no", "readable", *EVENT_PAYLOAD_SCHEMA)


def fire_message_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw event message and return its status and any errors."""
    scratch_dir = create_scratch_dir(spark, "validation")
    messages = repartition_small_scan(read_table(spark, data_dir, "fire_messages"))
    return validate_messages(
        messages, f"{scratch_dir}/events", f"{scratch_dir}/quarantine"
    )


def fire_event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the event history and return the messages with a per-key sequence number."""
    topic = FolderTopic(spark, create_scratch_dir(spark, "event-topic"))
    publish_events(read_table(spark, data_dir, "fire_events"), topic)
    numbered = with_running_aggregates(
        topic.replay(), ["msg_key"], ["msg_no"], {"seq": row_position()}
    )
    return numbered.selectExpr(
        "msg_no AS arrival_no",
        "msg_key",
        "if(msg_key IS NOT NULL, seq, NULL) AS key_seq",
        """nullif(regexp_extract(payload, '"event_time":"([^"]+)"'), '') AS time_text""",
        "payload",
    )
