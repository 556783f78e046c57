"""Incrementally sessionize each ground sensor's fire readings into episodes.

Spark's session windows emit a session only after the watermark closes it, but open episodes must
be visible and an arbitrarily late reading may still merge two of them. The output table therefore
serves as the state: each micro-batch is merged with the stored episodes close to it in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
)
from pyspark.sql.streaming import StreamingQuery

from firegrid.functions.text import is_ground_sensor
from firegrid.functions.timestamps import (
    MICROS_PER_SECOND,
    MINUTE_S,
    micros_between,
    time_bucket_index,
)
from firegrid.sources.keyed_table import KeyedTable
from firegrid.sources.storage import exists, materialize, create_scratch_dir
from firegrid.streaming.replay import create_replay_settings, replay_table
from firegrid.streaming.runtime import StreamSettings, start_stream

EPISODE_GAP_S = 30 * MINUTE_S

EPISODE_SCHEMA = {
    "sensor_id": "string",
    "first_time": "timestamp",
    "last_time": "timestamp",
    "readings": "bigint",
    "peak_temperature": "double",
}


def aggregate_partial_episodes(
    fires: DataFrame, gap_s: int = EPISODE_GAP_S
) -> DataFrame:
    """Pre-aggregate readings per sensor and ``gap_s`` time bucket, which cannot span a session gap.

    This leaves at most a few dozen rows per sensor per day to merge, regardless of input volume.
    """
    return (
        fires.groupBy("sensor_id", time_bucket_index("event_time", gap_s))
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            count("*").alias("readings"),
            F.max("temperature").alias("peak_temperature"),
        )
        .select(*EPISODE_SCHEMA)
    )


def merge_episodes(
    partial_df: DataFrame, stored_df: DataFrame, gap_s: int = EPISODE_GAP_S
) -> DataFrame:
    """Merge new partial episodes with the stored episodes and return the rows to upsert.

    The result contains new and updated episodes, plus tombstones (0 readings) for stored episodes
    that were merged into one with an earlier start.
    """
    gap_us = gap_s * MICROS_PER_SECOND
    earliest = partial_df.groupBy("sensor_id").agg(
        F.min("first_time").alias("earliest")
    )
    candidates = stored_df.join(earliest, "sensor_id").filter(
        micros_between("last_time", "earliest") <= gap_us
    )
    sensor_window = Window.partitionBy("sensor_id").orderBy("first_time", "is_new")
    preceding_window = sensor_window.rowsBetween(Window.unboundedPreceding, -1)
    after_gap = (
        micros_between(F.max("last_time").over(preceding_window), "first_time") > gap_us
    )
    start_times_sql = "array_union(array(start), stored_starts)"
    return (
        candidates.selectExpr(*EPISODE_SCHEMA, "false AS is_new")
        .unionByName(partial_df.selectExpr("*", "true AS is_new"))
        .withColumn("after_gap", after_gap)
        .withColumn("episode", count_if("after_gap").over(sensor_window))
        .groupBy("sensor_id", "episode")
        .agg(
            F.min("first_time").alias("start"),
            F.max("last_time").alias("last_time"),
            F.sum("readings").alias("readings"),
            F.max("peak_temperature").alias("peak_temperature"),
            bool_or("is_new").alias("touched"),
            expr("collect_list(first_time) FILTER (WHERE NOT is_new) AS stored_starts"),
        )
        .filter("touched")
        .withColumn("first_time", explode(expr(start_times_sql)))
        .withColumn("readings", expr("if(first_time = start, readings, 0)"))
        .select(*EPISODE_SCHEMA)
    )


def _open_episode_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, EPISODE_SCHEMA, ["sensor_id", "first_time"])


def read_episodes(spark: SparkSession, path: str) -> DataFrame:
    """Read the current episodes, including open ones."""
    return _open_episode_table(spark, path).read().filter("readings > 0")


def start_fire_episodes(
    events: DataFrame, output: str, settings: StreamSettings
) -> StreamingQuery:
    """Sessionize a stream of typed events and upsert the episodes into ``output``.

    Readings are added to the stored counts, so starting without a checkpoint needs a new output.
    """
    spark = events.sparkSession
    settings = settings.pinned(events.sparkSession)
    table = _open_episode_table(spark, output).create()
    if (
        not exists(spark, settings.state_path("checkpoint"))
        and not table.read().isEmpty()
    ):
        raise ValueError(
            f"{output} holds episodes, and a fresh start would count them again"
        )

    def merge_batch(batch_df: DataFrame, batch_label: str) -> None:
        partial_df = materialize(aggregate_partial_episodes(batch_df), "pieces")
        stored_df = table.read(partial_df.select("sensor_id")).filter("readings > 0")
        table.upsert(merge_episodes(partial_df, stored_df), batch_label, unique=True)

    fires = events.filter(col("is_fire") & is_ground_sensor() & isnotnull("event_time"))
    return start_stream(
        fires.select("sensor_id", "event_time", "temperature"), merge_batch, settings
    )


def sensor_fire_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full event history and return each ground sensor's fire episodes."""
    events = replay_table(spark, data_dir, "fire_events")
    output = create_scratch_dir(spark, "episodes")
    start_fire_episodes(
        events, output, create_replay_settings(spark)
    ).awaitTermination()
    return read_episodes(spark, output)
