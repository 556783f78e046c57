"""Deduplicate detections across satellite polls and publish fire events and alerts."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from firegrid.functions.timestamps import format_iso_utc, parse_iso
from firegrid.operators.frames import totals_per_key, union_all
from firegrid.plans.alert_topic import alert_messages
from firegrid.plans.events import decode_events, encode_events
from firegrid.plans.hotspots import to_fire_events, with_detection_identity
from firegrid.plans.risk import risk_alerts
from firegrid.schemas import EVENT_PAYLOAD_SCHEMA, HOTSPOT_ROW_SCHEMA
from firegrid.sources.files import CSV_READ_OPTIONS, table_path
from firegrid.sources.storage import materialize, require_path, create_scratch_dir
from firegrid.sources.topics import BatchLimit, create_file_stream_reader, open_topic
from firegrid.streaming.dedup import deduplicate_keep_first
from firegrid.streaming.live import load_tiled_facilities, read_published_alerts
from firegrid.streaming.replay import write_replay_files, create_replay_settings
from firegrid.streaming.runtime import StreamSettings, start_stream
from firegrid.streaming.weather_memory import WeatherCache

log = logging.getLogger(__name__)

POLL_INTERVAL_S = 300


def stream_polls(spark: SparkSession, polls: str, limit: BatchLimit) -> DataFrame:
    """Stream CSV files from a landing directory that receives one file per poll."""
    reader = create_file_stream_reader(spark, HOTSPOT_ROW_SCHEMA, limit).options(
        **CSV_READ_OPTIONS
    )
    return reader.csv(require_path(spark, polls, "folder of satellite polls"))


def start_hotspot_ingest(
    spark: SparkSession, polls: str, weather: str, events: str, settings: StreamSettings
) -> StreamingQuery:
    """Publish each new detection once as a weather-enriched fire event; log each poll's count.

    The trigger interval is 300 seconds unless ``settings`` overrides it.
    """
    event_topic = open_topic(spark, events).create()

    def publish_events(
        new_events: DataFrame, new_polls: DataFrame, batch_label: str
    ) -> None:
        event_topic.publish(encode_events(new_events), batch_label)
        if log.isEnabledFor(logging.INFO):
            published = new_events.selectExpr("event_time AS polled_at", "1 AS events")
            poll_counts = totals_per_key(new_polls.select("polled_at"), published)
            poll_counts = poll_counts.select(
                format_iso_utc("polled_at").alias("poll"), "events"
            )
            for poll, count in poll_counts.orderBy("poll").toLocalIterator():
                log.info("poll of %s: published %d events", poll, count)

    return _start_on_new_events(spark, polls, weather, publish_events, settings)


def start_satellite_alerts(
    spark: SparkSession,
    polls: str,
    weather: str,
    facilities: str,
    alerts: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Publish an alert for every facility in the risk cone of each new satellite detection."""
    targets = load_tiled_facilities(spark, facilities)
    alert_topic = open_topic(spark, alerts).create()

    def publish_alerts(
        new_events: DataFrame, new_polls: DataFrame, batch_label: str
    ) -> None:
        message_cols = {
            "msg_no": col("arrival_no"),
            "event_time": format_iso_utc("event_time"),
        }
        alert_topic.publish(
            alert_messages(risk_alerts(new_events.withColumns(message_cols), targets)),
            batch_label,
        )

    return _start_on_new_events(spark, polls, weather, publish_alerts, settings)


def _start_on_new_events(
    spark: SparkSession,
    polls: str,
    weather: str,
    handle: Callable[[DataFrame, DataFrame, str], None],
    settings: StreamSettings,
) -> StreamingQuery:
    """Start a query that passes deduplicated, weather-enriched detections to ``handle``.

    A detection counts as seen even if its first row is dropped for low confidence. The weather
    table keeps growing, so each batch checks it for new responses.
    """
    weather_cache = WeatherCache(spark, weather)
    if settings.interval_s is None:
        settings = replace(settings, interval_s=POLL_INTERVAL_S)

    def enrich_batch(batch_df: DataFrame, batch_label: str) -> None:
        first_rows = materialize(batch_df, "first-rows")
        (earliest_poll_us,) = first_rows.selectExpr(
            "unix_micros(min(polled_at))"
        ).first()
        if earliest_poll_us is None:
            return
        weather_df = weather_cache.answers_since(earliest_poll_us)
        new_events = to_fire_events(
            first_rows.filter("latitude IS NOT NULL"), weather_df
        )
        handle(
            materialize(new_events, "new-events"),
            first_rows.filter("latitude IS NULL"),
            batch_label,
        )

    # Emit a marker row without coordinates per poll, so polls with only duplicates are reported.
    hotspot_rows = stream_polls(spark, polls, settings.limit)
    markers = hotspot_rows.select(
        format_iso_utc("polled_at").alias("identity"), "row_no", "polled_at"
    )
    deduplicated = deduplicate_keep_first(
        union_all([with_detection_identity(hotspot_rows), markers]),
        ["identity"],
        "row_no",
    )
    return start_stream(deduplicated, enrich_batch, settings, "update")


def hotspot_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived polls and read the resulting fire events from the event topic."""
    polls = write_replay_files(spark, data_dir, "hotspot_rows", as_csv=True)
    weather = table_path(data_dir, "weather_responses")
    events = create_scratch_dir(spark, "events")
    start_hotspot_ingest(
        spark, polls, weather, events, create_replay_settings(spark)
    ).awaitTermination()
    value_cols = [
        name for name in EVENT_PAYLOAD_SCHEMA if name not in ("event_id", "event_time")
    ]
    published = decode_events(open_topic(spark, events).replay())
    return published.select(
        "event_id", parse_iso("event_time").alias("event_time"), *value_cols
    )


def satellite_risk_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived polls and read the at-risk facilities from the alert topic."""
    alerts = create_scratch_dir(spark, "alert-topic")
    start_satellite_alerts(
        spark,
        write_replay_files(spark, data_dir, "hotspot_rows", as_csv=True),
        table_path(data_dir, "weather_responses"),
        table_path(data_dir, "facilities"),
        alerts,
        create_replay_settings(spark),
    ).awaitTermination()
    return read_published_alerts(spark, alerts).select(
        "event_id",
        "facility_id",
        parse_iso("event_time").alias("event_time"),
        "sensor_id",
        "wind_speed_mph",
        "wind_direction_deg",
        "building_type",
        "building_name",
    )
