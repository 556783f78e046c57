"""Live pipeline that generates alerts from fire events and upserts them into the alert store."""

from __future__ import annotations

import logging
import time
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from firegrid.functions.zones import BASE_LENGTH_M
from firegrid.operators.frames import cached
from firegrid.plans.alert_topic import (
    PUBLISHED_ALERT_FIELDS,
    alert_messages,
    decode_alerts,
    to_store_rows,
)
from firegrid.plans.events import decode_events, filter_located_fires
from firegrid.plans.maintenance import create_scratch_store
from firegrid.plans.risk import prepare_alert_targets, risk_alerts
from firegrid.sources.alert_store import AlertStore
from firegrid.sources.buildings import read_facilities
from firegrid.sources.files import table_path
from firegrid.sources.sorted_table import TiledTable
from firegrid.sources.storage import create_scratch_dir
from firegrid.sources.topics import open_topic
from firegrid.streaming.replay import create_replay_settings
from firegrid.streaming.runtime import StreamSettings, run_stages, start_stream

log = logging.getLogger(__name__)


def load_tiled_facilities(spark: SparkSession, facilities: str) -> TiledTable:
    """The facility table, decoded and sorted once for all micro-batches; fails if it is missing."""
    return TiledTable.store(
        prepare_alert_targets(read_facilities(spark, facilities)), "targets"
    )


def start_risk_alerts(
    spark: SparkSession,
    events: str,
    facilities: str,
    alerts: str,
    settings: StreamSettings,
    base_m: float = BASE_LENGTH_M,
) -> StreamingQuery:
    """Publish an alert for every facility in the risk cone of each fire on the event topic."""
    targets = load_tiled_facilities(spark, facilities)
    alert_topic = open_topic(spark, alerts).create()

    def publish_alerts(batch_df: DataFrame, batch_label: str) -> None:
        with cached(batch_df) as fires:
            if fires.count():
                alert_topic.publish(
                    alert_messages(risk_alerts(fires, targets, base_m)), batch_label
                )

    decoded = decode_events(_stream_topic(spark, events, settings))
    return start_stream(
        filter_located_fires(decoded).drop("msg_key", "payload"),
        publish_alerts,
        settings,
    )


def start_alert_sink(
    spark: SparkSession,
    alerts: str,
    store: str,
    settings: StreamSettings,
    stamp: str = "now",
    feed: str | None = None,
) -> StreamingQuery:
    """Upsert the alert topic into the store, creating it if absent, and log the running total.

    ``stamp`` selects the ingestion timestamp: ``now`` uses the write time, so latency reports are
    end-to-end, and ``received`` uses the message timestamp, which is reproducible on replay.
    Message numbers are compared within a ``feed``, which defaults to the current stream run.
    """
    timestamp_exprs = {"received": col("ingestion_ts"), "now": current_timestamp()}
    if stamp not in timestamp_exprs:
        raise ValueError(
            f"expected the stamp {' or '.join(timestamp_exprs)}, got {stamp}"
        )
    alert_store, start_time, total = (
        AlertStore(spark, store).create(),
        time.monotonic(),
        0,
    )
    settings = settings.pinned(spark)

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        nonlocal total
        timestamped_df = batch_df.withColumn("ingestion_ts", timestamp_exprs[stamp])
        rows_written = alert_store.upsert(
            timestamped_df, batch_label, feed=feed or settings.run
        )
        total += rows_written
        rate = total / (time.monotonic() - start_time)
        log.info(
            "stored %d alerts; %d in all, %.1f per second", rows_written, total, rate
        )

    return start_stream(
        to_store_rows(_stream_topic(spark, alerts, settings)), upsert_batch, settings
    )


def _stream_topic(
    spark: SparkSession, location: str, settings: StreamSettings
) -> DataFrame:
    """Stream a topic. Long-running streams create it, as they may start before the producer."""
    topic = open_topic(spark, location)
    return (topic if settings.drain else topic.create()).stream(settings.limit)


def run_live_system(
    spark: SparkSession,
    events: str,
    facilities: str,
    alerts: str,
    store: str,
    settings: StreamSettings,
    stop: Event | None = None,
    stamp: str = "now",
) -> None:
    """Run the risk stream and the alert sink, each with its own checkpoint, until stopped."""
    stages = [
        lambda: start_risk_alerts(
            spark, events, facilities, alerts, settings.stage("risk")
        ),
        lambda: start_alert_sink(spark, alerts, store, settings.stage("sink"), stamp),
    ]
    run_stages(stages, settings.drain, stop)


def read_published_alerts(spark: SparkSession, topic: str) -> DataFrame:
    """Read and decode the alerts that a risk job has published so far."""
    return decode_alerts(open_topic(spark, topic).replay(), PUBLISHED_ALERT_FIELDS)


def risk_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw event messages and read the resulting alerts from the alert topic."""
    events = table_path(data_dir, "fire_messages")
    facilities = table_path(data_dir, "facilities")
    alerts = create_scratch_dir(spark, "alert-topic")
    start_risk_alerts(
        spark, events, facilities, alerts, create_replay_settings(spark)
    ).awaitTermination()
    return read_published_alerts(spark, alerts).select(
        "msg_no",
        "facility_id",
        "event_id",
        "event_time",
        "fire_lat",
        "fire_lon",
        "temperature",
        "wind_speed_mph",
        "wind_direction_deg",
        "humidity_percent",
        "building_type",
        "building_name",
        "building_geom",
    )


def alert_sink_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sink over the alert message backlog and return the stored alerts."""
    alerts = table_path(data_dir, "alert_messages")
    store = create_scratch_store(spark, data_dir)
    settings = create_replay_settings(spark)
    start_alert_sink(spark, alerts, store.path, settings, "received").awaitTermination()
    return store.read()


def fire_to_store_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live pipeline over the raw event messages and return the stored alerts."""
    events = table_path(data_dir, "fire_messages")
    facilities = table_path(data_dir, "facilities")
    alerts = create_scratch_dir(spark, "alert-topic")
    store = create_scratch_dir(spark, "store")
    settings = create_replay_settings(spark)
    run_live_system(
        spark, events, facilities, alerts, store, settings, stamp="received"
    )
    return AlertStore(spark, store).read()
