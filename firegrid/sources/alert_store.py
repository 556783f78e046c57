"""The live alert store, keyed by event and building name, and its date-partitioned archive."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    timestamp_micros,
    unix_micros,
)

from firegrid.operators.frames import empty_dataframe
from firegrid.schemas import ALERT_KEY, STORED_ALERT_SCHEMA
from firegrid.sources import storage
from firegrid.sources.files import read_parquet
from firegrid.sources.keyed_table import KeyedTable, Selection

ARCHIVED_ALERT_SCHEMA = {**STORED_ALERT_SCHEMA, "archive_label": "string"}
_VERSION_SCHEMA = {"feed": "string", "msg_no": "bigint"}


class AlertStore:
    """Alerts keyed by ``(event_id, building_name)``. A missing store is safe to read or clear.

    Conflicts are resolved by last write wins. Within a single *feed*, such as one streaming run,
    the highest ``msg_no`` wins instead, so out-of-order or replayed batches give the same result.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = {**STORED_ALERT_SCHEMA, **_VERSION_SCHEMA}
        self.path = path
        self.table = KeyedTable(
            spark, path, schema, ALERT_KEY, version=list(_VERSION_SCHEMA)
        )

    def exists(self) -> bool:
        """Return whether the store has been created."""
        return self.table.exists()

    def create(self) -> AlertStore:
        """Create an empty store if it does not exist."""
        self.table.create()
        return self

    def read(self) -> DataFrame:
        """Return a snapshot of the current alerts, without the version columns."""
        return self.table.read().drop(*_VERSION_SCHEMA)

    def upsert(
        self,
        alerts: DataFrame,
        batch_id: str | None = None,
        unique: bool = False,
        feed: str | None = None,
    ) -> int:
        """Upsert full rows, skipping those with a null key, and return the number of keys written.

        If ``feed`` is omitted, a unique feed ID is generated for this call.
        """
        if "msg_no" not in alerts.columns:
            alerts = alerts.withColumn("msg_no", lit(None).cast("bigint"))
        if "ingestion_ts" not in alerts.columns:
            alerts = alerts.withColumn("ingestion_ts", current_timestamp())
        alerts = alerts.withColumn("feed", lit(feed or uuid.uuid4().hex))
        return self.table.upsert(alerts.dropna(subset=ALERT_KEY), batch_id, unique)

    def select(self, condition: Column) -> Selection:
        """Count all alerts and locate the matching ones, so ``delete`` can skip the lookup."""
        return self.table.select(condition)

    def delete(
        self,
        condition: Column | Selection,
        first: Callable[[DataFrame], None] | None = None,
    ) -> int:
        """Pass matching alerts to the optional ``first`` hook, delete them and return the count."""
        return self.table.delete(
            condition, first and (lambda df: first(df.drop(*_VERSION_SCHEMA)))
        )

    def clear(self) -> None:
        """Delete all alerts, keeping the store and its schema."""
        self.table.clear()


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read alerts from a store or its Parquet export. A missing path gives an empty DataFrame."""
    store = AlertStore(spark, path)
    if store.exists() or not storage.exists(spark, path):
        return store.read()
    return read_parquet(spark, path, STORED_ALERT_SCHEMA, "alerts")


def archive_label(run_time: datetime) -> str:
    """Return the archive partition label for a retention run at ``run_time``."""
    return f"{run_time.astimezone(UTC):%Y_%m_%d}"


class AlertArchive:
    """Expired alerts, partitioned by the date of the run that archived them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def read(self) -> DataFrame:
        """Read alerts with their ``archive_label``. A missing archive gives an empty DataFrame."""
        if not storage.exists(self.spark, self.path):
            return empty_dataframe(self.spark, ARCHIVED_ALERT_SCHEMA)
        return read_parquet(
            self.spark, self.path, ARCHIVED_ALERT_SCHEMA, "alert archive"
        )

    def add(self, alerts: DataFrame, label: str) -> int:
        """Archive the alerts idempotently and return the input row count.

        Alerts already archived by an interrupted run are skipped, and nothing is written if no
        new alerts remain.
        """
        count, min_ingestion_us = alerts.agg(
            F.count("*"), F.min(unix_micros("ingestion_ts"))
        ).first()
        if not count:
            return 0
        archived = self.read().filter(
            col("ingestion_ts") >= timestamp_micros(lit(min_ingestion_us))
        )
        if not archived.isEmpty():
            alerts = alerts.subtract(archived.select(*alerts.columns))
            if alerts.isEmpty():
                return count
        staging_dir = storage.UniquePath(self.spark, self.path, "_")
        alerts.write.parquet(staging_dir.path)
        staging_dir.publish(
            f"{self.path}/archive_label={label}/part=p{staging_dir.name}"
        )
        return count
