"""Bulk maintenance jobs for the alert store. All are safe to interrupt and rerun."""

from __future__ import annotations

import logging
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when

from firegrid.functions.text import is_simulated
from firegrid.operators.frames import union_all
from firegrid.plans.alert_topic import to_store_rows
from firegrid.plans.alerts import load_alerts
from firegrid.schemas import ALERT_KEY, ALERT_PAYLOAD_SCHEMA
from firegrid.sources.alert_store import AlertArchive, AlertStore, archive_label
from firegrid.sources.files import read_table, repartition_small_scan
from firegrid.sources.storage import (
    materialize,
    create_scratch_dir,
    short_lived_scratch,
)

log = logging.getLogger(__name__)

RETENTION_DAYS = 7
RETENTION_REPORT_TIME = datetime(2026, 8, 15, tzinfo=UTC)


class RetentionReport(NamedTuple):
    """Row counts for a retention run: initially in the store, archived and remaining."""

    before: int
    archived: int
    after: int


def archive_old_alerts(
    spark: SparkSession,
    store: str,
    archive: str,
    days: float = RETENTION_DAYS,
    now: datetime | None = None,
) -> RetentionReport:
    """Archive alerts ingested more than ``days`` before ``now``, labelled with the run date.

    Alerts are deleted from the store only after they are written to the archive. If a run is
    interrupted between the two steps, the next run completes it.
    """
    now = now or datetime.now(UTC)
    alert_store = AlertStore(spark, store).create()
    alert_archive = AlertArchive(spark, archive)
    with short_lived_scratch():
        expired = alert_store.select(col("ingestion_ts") < now - timedelta(days=days))
        archived_count = alert_store.delete(
            expired, first=lambda alerts: alert_archive.add(alerts, archive_label(now))
        )
    report = RetentionReport(
        expired.total, archived_count, expired.total - archived_count
    )
    log.info("retention: %d alerts before, %d archived, %d after", *report)
    _log_obsolete_paths(alert_store)
    return report


def purge_simulations(spark: SparkSession, store: str) -> None:
    """Delete alerts from simulations and load tests, without creating a missing store."""
    alert_store = AlertStore(spark, store)
    log.info("purged %d simulated alerts", alert_store.delete(is_simulated()))
    _log_obsolete_paths(alert_store)


def _log_obsolete_paths(store: AlertStore) -> None:
    if obsolete_paths := store.table.unused_paths():
        log.info(
            "%d folders of the store are obsolete; obsolete-files lists them",
            len(obsolete_paths),
        )


def merge_alerts(messages: DataFrame, store: AlertStore) -> DataFrame:
    """Upsert a message backlog as one batch and return the merge action for each key.

    ``action`` is ``insert`` for a new key, ``refresh`` if only the ingestion time changed, and
    ``update`` otherwise.
    """
    value_cols = [name for name in ALERT_PAYLOAD_SCHEMA if name not in ALERT_KEY]
    latest_message = F.max(struct("msg_no", "ingestion_ts", *value_cols))
    latest_alerts = materialize(
        to_store_rows(messages)
        .groupBy(*ALERT_KEY)
        .agg(latest_message.alias("last"), count("*").alias("deliveries"))
        .select(*ALERT_KEY, "last.*", "deliveries"),
        "backlog",
    )
    existing_alerts = store.read().select(
        *ALERT_KEY,
        struct(*value_cols).alias("stored"),
        col("ingestion_ts").alias("previous_ingestion_ts"),
    )
    store.create().upsert(latest_alerts, unique=True)
    action = (
        when(isnull("stored"), "insert")
        .when(col("stored") == struct(*value_cols), "refresh")
        .otherwise("update")
    )
    return latest_alerts.join(existing_alerts, ALERT_KEY, "left").select(
        *ALERT_KEY,
        "msg_no",
        "deliveries",
        action.alias("action"),
        "ingestion_ts",
        "previous_ingestion_ts",
    )


def create_scratch_store(spark: SparkSession, data_dir: str) -> AlertStore:
    """Create a scratch copy of the alert store so that queries do not modify ``data_dir``."""
    store = AlertStore(spark, create_scratch_dir(spark, "store"))
    store.upsert(load_alerts(spark, data_dir), unique=True)
    return store


def alert_retention(
    spark: SparkSession,
    data_dir: str,
    days: float = RETENTION_DAYS,
    now: datetime = RETENTION_REPORT_TIME,
) -> DataFrame:
    """Return every alert with its storage tier after a retention run."""
    store = create_scratch_store(spark, data_dir)
    archive = create_scratch_dir(spark, "archive")
    archive_old_alerts(spark, store.path, archive, days, now)
    tiers = {"live": store, "archive": AlertArchive(spark, archive)}
    return union_all(
        tier.read().withColumn("tier", lit(name)) for name, tier in tiers.items()
    )


def simulation_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that remain after purging simulation and load test data."""
    store = create_scratch_store(spark, data_dir)
    purge_simulations(spark, store.path)
    return store.read()


def alert_batch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-key result of merging pending alert messages into the store."""
    messages = repartition_small_scan(read_table(spark, data_dir, "alert_messages"))
    return merge_alerts(messages, create_scratch_store(spark, data_dir))


def alert_store_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise a store's contents after each lifecycle step, from nonexistent to cleared."""
    store = AlertStore(spark, f"{create_scratch_dir(spark, 'lifecycle')}/store")
    alerts = load_alerts(spark, data_dir)
    actions = {
        "read": store.read,
        "create": store.create,
        "load": lambda: store.upsert(alerts, unique=True),
        "create_again": store.create,
        "reload": lambda: store.upsert(alerts, unique=True),
        "empty_batch": lambda: store.upsert(alerts.filter("false"), unique=True),
        "clear": store.clear,
    }
    summaries = []
    for step, (name, action) in enumerate(actions.items(), 1):
        action()
        summaries.append(
            store.read().selectExpr(
                f"{step} AS step",
                f"'{name}' AS action",
                "count(*) AS alerts",
                "count(DISTINCT event_id) AS events",
                "max(event_time) AS newest_event_time",
            )
        )
    return union_all(summaries)
