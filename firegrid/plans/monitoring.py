"""Measure the live system's latency and throughput against their targets."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    percentile_approx,
    struct,
    unix_seconds,
)

from firegrid.functions.text import get_event_source
from firegrid.functions.timestamps import millis_between, seconds_between, utc_date
from firegrid.operators.frames import union_all
from firegrid.plans.alerts import load_alerts
from firegrid.schemas import ALERT_KEY
from firegrid.sources.alert_store import read_alerts
from firegrid.sources.files import read_table, table_path

log = logging.getLogger(__name__)

LATENCY_TARGET_S = 30
THROUGHPUT_TARGET_PER_S = 1000
RECENT_ALERTS = 500
HISTOGRAM_BINS = 20
PERCENTILE_ACCURACY = 10_000
"""Accuracy for ``percentile_approx``; the relative rank error is at most 1/10,000."""


def latency_ms() -> Column:
    """Return an alert's event-to-ingestion latency in milliseconds; null if ``event_time`` is."""
    return millis_between("event_time", "ingestion_ts")


def get_recent_latencies(alerts: DataFrame, limit: int = RECENT_ALERTS) -> DataFrame:
    """Return the latencies of the most recently ingested alerts in column ``ms``."""
    recent_alerts = alerts.orderBy(desc("ingestion_ts"), *ALERT_KEY).limit(limit)
    return recent_alerts.select(latency_ms().alias("ms"))


def summarise_latency(
    alerts: DataFrame, target_s: float = LATENCY_TARGET_S
) -> DataFrame:
    """Return one row with mean, min and max recent latency and whether the mean is on target."""
    return get_recent_latencies(alerts).selectExpr(
        "count(*) AS evaluated",
        "count(ms) AS measured",
        "avg(ms) / 1000 AS avg_latency_s",
        "min(ms) / 1000 AS min_latency_s",
        "max(ms) / 1000 AS max_latency_s",
        f"avg(ms) < {1000 * target_s} AS meets_target",
    )


def bin_latencies(alerts: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count recent latencies in equal-width bins from min to max, including empty bins."""
    bin_expr = f"if(hi = lo, 0, least({bins} * (_ms - lo) div (hi - lo), {bins - 1}))"
    return (
        get_recent_latencies(alerts)
        .selectExpr("min(ms) AS lo", "max(ms) AS hi", "collect_list(ms) AS latencies")
        .filter("lo IS NOT NULL")
        .selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin")
        .selectExpr(
            "bin",
            f"(lo + bin * (hi - lo) / {bins}) / 1000 AS lower_s",
            f"(lo + (bin + 1) * (hi - lo) / {bins}) / 1000 AS upper_s",
            f"bigint(size(filter(latencies, _ms -> {bin_expr} = bin))) AS alerts",
        )
    )


def compute_daily_percentiles(alerts: DataFrame) -> DataFrame:
    """Compute approximate latency percentiles and the exact max by ingestion date and source."""
    return (
        alerts.filter("event_time IS NOT NULL")
        .groupBy(
            utc_date("ingestion_ts").alias("day"), get_event_source().alias("source")
        )
        .agg(
            count("*").alias("alerts"),
            percentile_approx(
                latency_ms(), [0.5, 0.95, 0.99], PERCENTILE_ACCURACY
            ).alias("ms"),
            F.max(latency_ms()).alias("max_ms"),
        )
        .selectExpr(
            "day",
            "source",
            "alerts",
            "ms[0] / 1000 AS p50_s",
            "ms[1] / 1000 AS p95_s",
            "ms[2] / 1000 AS p99_s",
            "max_ms / 1000 AS max_s",
        )
    )


def compute_throughput(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each topic's mean and peak message rate and whether the peak is on target."""
    arrivals = union_all(
        messages.select(lit(name).alias("topic"), col("received_at").alias("at"))
        for name, messages in topics.items()
    )
    return (
        arrivals.groupBy("topic", unix_seconds("at").alias("second"))
        .agg(
            count("*").alias("n"), F.min("at").alias("first"), F.max("at").alias("last")
        )
        .groupBy("topic")
        .agg(
            F.sum("n").alias("messages"),
            seconds_between(F.min("first"), F.max("last")).alias("elapsed_s"),
            F.min(struct(-col("n"), "second", "n")).alias("peak"),
        )
        .selectExpr(
            "topic",
            "messages",
            "elapsed_s",
            "try_divide(messages, elapsed_s) AS avg_per_s",
            "peak.n AS peak_per_s",
            "timestamp_seconds(peak.second) AS peak_second",
            f"peak.n > {THROUGHPUT_TARGET_PER_S} AS meets_target",
        )
    )


def check_latency(spark: SparkSession, store: str) -> DataFrame:
    """Return a store's latency summary, logging a warning if the store is missing or empty."""
    alerts = read_alerts(spark, store)
    if alerts.isEmpty():
        log.warning(
            "the alert store at %s is missing or empty: no latency to report", store
        )
    return summarise_latency(alerts)


def latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the mean ingestion latency of the latest 500 alerts is under 30 seconds."""
    return check_latency(spark, table_path(data_dir, "alerts_live"))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latency histogram for the latest 500 alerts."""
    return bin_latencies(load_alerts(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily latency percentiles per source across all stored alerts."""
    return compute_daily_percentiles(load_alerts(spark, data_dir))


def ingest_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message rates of the event and alert topics."""
    table_names = ("fire_messages", "alert_messages")
    return compute_throughput(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )
