"""Streaming aggregations upserted into keyed tables: alert rates, fire activity, sensor status.

By default there is no watermark, so late data is always counted and windows never close. A
``horizon`` such as ``"7 days"`` sets a watermark to bound state: windows that far behind the latest
event time are final.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    max_by,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from firegrid.functions.grid import OVERVIEW_LEVEL, cell_xy
from firegrid.functions.text import get_event_source
from firegrid.functions.timestamps import (
    HOUR_S,
    MICROS_PER_SECOND,
    micros_between,
    parse_iso,
)
from firegrid.functions.values import finite_or_null, is_valid_position
from firegrid.plans.alert_topic import decode_alerts
from firegrid.plans.monitoring import LATENCY_TARGET_S
from firegrid.sources.keyed_table import KeyedTable
from firegrid.sources.storage import create_scratch_dir
from firegrid.streaming.replay import create_replay_settings, replay_table
from firegrid.streaming.runtime import StreamSettings, start_upsert_stream

RATE_WINDOW = "5 minutes"
ACTIVITY_WINDOW = "60 minutes"
ACTIVITY_SLIDE = "15 minutes"
ACTIVITY_MAX_DELAY_S = 2 * HOUR_S


def alert_rates(messages: DataFrame, horizon: str | None = None) -> DataFrame:
    """Compute alert count and latency per feed and event-time window; check the latency target."""
    alerts = decode_alerts(messages, {"event_id": "string", "event_time": "string"})
    alerts = alerts.withColumn("event_time", parse_iso("event_time")).dropna()
    latency_micros = micros_between("event_time", "received_at")
    return (
        _with_optional_watermark(alerts, horizon)
        .groupBy(window("event_time", RATE_WINDOW), get_event_source().alias("source"))
        .agg(
            count("*").alias("alerts"),
            (avg(latency_micros) / MICROS_PER_SECOND).alias("avg_latency_s"),
            (F.max(latency_micros) / MICROS_PER_SECOND).alias("max_latency_s"),
        )
        .selectExpr("window.start AS window_start", "* EXCEPT (window)")
        .withColumn("meets_target", col("avg_latency_s") < LATENCY_TARGET_S)
    )


def fire_activity(events: DataFrame, horizon: str | None = None) -> DataFrame:
    """Count readings and fires per coarse cell and one-hour sliding window with at least one fire.

    Late rows are filtered on their own ``event_time`` and ``received_at``, independently of
    micro-batch boundaries.
    """
    is_on_time = (
        micros_between("event_time", "received_at")
        <= ACTIVITY_MAX_DELAY_S * MICROS_PER_SECOND
    )
    return (
        _with_optional_watermark(
            events.filter(is_valid_position() & is_on_time), horizon
        )
        .groupBy(
            window("event_time", ACTIVITY_WINDOW, ACTIVITY_SLIDE),
            *cell_xy("longitude", "latitude", OVERVIEW_LEVEL),
        )
        .agg(
            count("*").alias("readings"),
            count_if("is_fire").alias("fires"),
            F.max(when(col("is_fire"), col("wind_speed_mph"))).alias("max_wind_mph"),
        )
        .filter("fires > 0")
        .selectExpr("window.start AS window_start", "* EXCEPT (window)")
    )


def sensor_status(events: DataFrame) -> DataFrame:
    """Return each sensor's latest reading by event time, reading count and last fire time."""
    position_cols = (
        finite_or_null(name).alias(name) for name in ("latitude", "longitude")
    )
    reading = struct(
        "arrival_no", "event_time", *position_cols, "temperature", "is_fire"
    )
    return (
        events.dropna(subset=["sensor_id", "event_time"])
        .groupBy("sensor_id")
        .agg(
            max_by(reading, struct("event_time", "arrival_no")).alias("newest"),
            count("*").alias("readings"),
            F.max(when(col("is_fire"), col("event_time"))).alias("last_fire_time"),
        )
        .select("sensor_id", "newest.*", "readings", "last_fire_time")
    )


def _with_optional_watermark(df: DataFrame, horizon: str | None) -> DataFrame:
    return df.withWatermark("event_time", horizon) if horizon else df


def start_alert_rates(
    messages: DataFrame,
    output: str,
    settings: StreamSettings,
    horizon: str | None = None,
) -> StreamingQuery:
    """Start upserting alert rates from alert messages into the keyed table at ``output``."""
    keys = ["window_start", "source"]
    return start_upsert_stream(alert_rates(messages, horizon), output, keys, settings)


def start_fire_activity(
    events: DataFrame, output: str, settings: StreamSettings, horizon: str | None = None
) -> StreamingQuery:
    """Start upserting fire activity from typed events into the keyed table at ``output``."""
    keys = ["window_start", "cell_x", "cell_y"]
    return start_upsert_stream(fire_activity(events, horizon), output, keys, settings)


def start_sensor_status(
    events: DataFrame, output: str, settings: StreamSettings
) -> StreamingQuery:
    """Start upserting each sensor's latest reading into the keyed table at ``output``."""
    return start_upsert_stream(sensor_status(events), output, ["sensor_id"], settings)


def alert_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all alert messages and return volume and latency per feed in five-minute windows."""
    messages = replay_table(spark, data_dir, "alert_messages")
    output = create_scratch_dir(spark, "rates")
    start_alert_rates(
        messages, output, create_replay_settings(spark)
    ).awaitTermination()
    return KeyedTable.open(spark, output).read()


def fire_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full event history and return fire activity in one-hour sliding windows."""
    events = replay_table(spark, data_dir, "fire_events")
    output = create_scratch_dir(spark, "activity")
    start_fire_activity(
        events, output, create_replay_settings(spark)
    ).awaitTermination()
    return KeyedTable.open(spark, output).read()


def sensor_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full event history and return the latest reading for each sensor."""
    events = replay_table(spark, data_dir, "fire_events")
    output = create_scratch_dir(spark, "status")
    start_sensor_status(
        events, output, create_replay_settings(spark)
    ).awaitTermination()
    return KeyedTable.open(spark, output).read()
