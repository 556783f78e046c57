"""Backfill the alert store with nightly retention and query history across storage tiers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from firegrid.operators.frames import union_all
from firegrid.plans.maintenance import (
    RETENTION_DAYS,
    archive_old_alerts,
    create_scratch_store,
)
from firegrid.schemas import ALERT_KEY
from firegrid.sources import storage
from firegrid.sources.alert_store import AlertArchive, AlertStore, archive_label
from firegrid.sources.files import table_path
from firegrid.sources.topics import FolderTopic, open_topic
from firegrid.streaming.live import start_alert_sink
from firegrid.streaming.replay import create_replay_settings
from firegrid.streaming.runtime import StreamSettings

FIRST_NIGHT = date(2026, 8, 13)
LAST_NIGHT = date(2026, 8, 15)


def catch_up(
    spark: SparkSession,
    alerts: str,
    store: str,
    archive: str,
    first_night: date,
    last_night: date,
    settings: StreamSettings,
    days: float = RETENTION_DAYS,
) -> None:
    """Backfill alert messages as if retention had run at the start of each day in the range.

    Before each retention run, the sink ingests only the messages received up to that time; the rest
    follow the last run. Completed intervals are checkpointed, so an interrupted job can resume.
    """
    settings = settings.pinned(spark)
    messages = open_topic(spark, alerts).replay()
    staging_topic = FolderTopic(spark, settings.state_path("inbox")).create()
    sink_settings = StreamSettings(
        settings.state_path("sink"), drain=True, limit=settings.limit
    )
    for start, end in pairwise([None, *_midnights(first_night, last_night), None]):
        interval_label = f"{settings.run}-until-{archive_label(end) if end else 'end'}"
        completion_marker = settings.state_path(f"finished/{interval_label}")
        if storage.exists(spark, completion_marker):
            continue
        pending = messages.filter(col("received_at") >= start) if start else messages
        staging_topic.publish(
            pending.filter(col("received_at") < end) if end else pending, interval_label
        )
        start_alert_sink(
            spark, staging_topic.path, store, sink_settings, "received", interval_label
        ).awaitTermination()
        if end:
            archive_old_alerts(spark, store, archive, days, end)
        storage.make_dir(spark, completion_marker)


def _midnights(start_date: date, end_date: date) -> Sequence[datetime]:
    start = datetime.combine(start_date, time(), UTC)
    return [
        start + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def alert_history(spark: SparkSession, store: str, archive: str) -> DataFrame:
    """Return all live and archived alerts with their storage tier, flagging the latest per key.

    ``stored_in`` is ``live``, which sorts after every date, or the date of the archiving run.
    """
    tiers = [
        AlertStore(spark, store).read().withColumn("stored_in", lit("live")),
        AlertArchive(spark, archive)
        .read()
        .withColumnRenamed("archive_label", "stored_in"),
    ]
    latest_tier = F.max("stored_in").over(Window.partitionBy(*ALERT_KEY))
    return union_all(tiers).withColumn("is_current", col("stored_in") == latest_tier)


def alert_tiered_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the message backlog with three nightly retention runs and return the full history."""
    store = create_scratch_store(spark, data_dir).path
    archive = storage.create_scratch_dir(spark, "archive")
    alerts = table_path(data_dir, "alert_messages")
    catch_up(
        spark,
        alerts,
        store,
        archive,
        FIRST_NIGHT,
        LAST_NIGHT,
        create_replay_settings(spark),
    )
    return alert_history(spark, store, archive)
