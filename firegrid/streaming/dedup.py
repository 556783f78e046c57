"""Deduplicate streams by key to handle producer retries and broker redeliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from firegrid.schemas import FIRE_EVENT_SCHEMA
from firegrid.sources.append_table import AppendTable
from firegrid.sources.storage import create_scratch_dir
from firegrid.streaming.replay import replay_in_order, create_replay_settings
from firegrid.streaming.runtime import StreamSettings, start_stream


def deduplicate_keep_first(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Emit the first row per key by ``order_col``, once. Requires update output mode.

    ``dropDuplicates`` keeps an arbitrary row per batch and sends all duplicates of a key to one
    task. An aggregation keeps the correct row and combines duplicates before the shuffle. It emits
    a key in every batch that contains it, so the batch timestamp is used to detect the first one.
    """
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.withColumn("_batch", current_timestamp())
        .groupBy(*keys)
        .agg(
            min_by(struct(*value_cols), order_col).alias("_row"),
            (F.min("_batch") == F.max("_batch")).alias("_is_new"),
        )
        .filter("_is_new")
        .select(*(name if name in keys else f"_row.{name}" for name in df.columns))
    )


def open_unique_events_table(spark: SparkSession, path: str) -> AppendTable:
    """Open the output table of :func:`start_event_dedup`."""
    return AppendTable(spark, path, FIRE_EVENT_SCHEMA)


def start_event_dedup(
    events: DataFrame, output: str, settings: StreamSettings
) -> StreamingQuery:
    """Append each event's first delivery to ``output``, dropping duplicates however late they are.

    Events with a null ID cannot be deduplicated, so they all pass through and use no state.
    """
    deduplicated = deduplicate_keep_first(
        events.filter("event_id IS NOT NULL"), ["event_id"], "arrival_no"
    )
    output_df = deduplicated.unionByName(events.filter("event_id IS NULL"))
    table = open_unique_events_table(events.sparkSession, output)
    return start_stream(output_df, table.append, settings, "update")


def fire_event_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event history through the deduplication stream and return its output."""
    events = replay_in_order(spark, data_dir, "fire_events")
    output = create_scratch_dir(spark, "once")
    start_event_dedup(events, output, create_replay_settings(spark)).awaitTermination()
    columns = (
        "arrival_no",
        "event_id",
        "event_time",
        "sensor_id",
        "temperature",
        "is_fire",
    )
    return open_unique_events_table(spark, output).read().select(*columns)
