"""Sensor network health metrics derived from the event history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    when,
)

from firegrid.functions.grid import OVERVIEW_LEVEL, cell_xy
from firegrid.functions.text import is_ground_sensor
from firegrid.functions.timestamps import (
    HOUR_S,
    time_bucket_index,
    seconds_between,
    utc_date,
)
from firegrid.functions.values import is_true
from firegrid.operators.hot_keys import lookup_join
from firegrid.operators.running import running_max, with_running_aggregates
from firegrid.plans.events import fires_in
from firegrid.sources.files import read_table
from firegrid.sources.storage import materialize

OUTAGE_HOURS = 12
LATE_AFTER_S = 30

MIN_VALID_READING = -100.0
"""Readings below this value are sensor error codes, not temperatures."""
MAX_AIR_TEMPERATURE_C = 50.0


def detect_outages(events: DataFrame, hours: int = OUTAGE_HOURS) -> DataFrame:
    """Find gaps longer than ``hours`` in each ground sensor's readings.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last
    readings are compared. This leaves a few rows per sensor per day, regardless of event volume.
    """
    readings = events.filter(is_ground_sensor() & isnotnull("event_time"))
    max_event_time = readings.agg(F.max("event_time")).scalar()
    gap_s = seconds_between("silent_from", "silent_until")
    return (
        readings.groupBy(
            "sensor_id", time_bucket_index("event_time", hours * HOUR_S).alias("period")
        )
        .agg(
            F.min("event_time").alias("first"), F.max("event_time").alias("silent_from")
        )
        .withColumn(
            "next",
            lead("first").over(Window.partitionBy("sensor_id").orderBy("period")),
        )
        .withColumn("silent_until", coalesce("next", max_event_time))
        .filter(gap_s > hours * HOUR_S)
        .select(
            "sensor_id",
            "silent_from",
            "silent_until",
            (gap_s / HOUR_S).alias("hours"),
            isnull("next").alias("still_silent"),
        )
    )


def audit_arrivals(events: DataFrame, late_after_s: float = LATE_AFTER_S) -> DataFrame:
    """Count null-timestamp, future-dated, late, out-of-order and duplicate events per sensor."""
    readings = events.filter("sensor_id IS NOT NULL").select(
        "sensor_id", "arrival_no", "event_id", "event_time", "received_at"
    )
    running_aggs = {"newest_so_far": running_max(col("event_time"))}
    delay_s = seconds_between("event_time", "received_at")
    return (
        with_running_aggregates(readings, ["sensor_id"], ["arrival_no"], running_aggs)
        .groupBy("sensor_id")
        .agg(
            count("*").alias("readings"),
            count_if(isnull("event_time")).alias("no_time"),
            count_if(delay_s < 0).alias("ahead"),
            count_if(delay_s > late_after_s).alias("late"),
            count_if(col("event_time") < col("newest_so_far")).alias("out_of_order"),
            (count("event_id") - count_distinct("event_id")).alias("repeats"),
            F.max(delay_s).alias("max_delay_s"),
        )
    )


def count_distinct_activity(fires: DataFrame, level: int = OVERVIEW_LEVEL) -> DataFrame:
    """Count readings and exact distinct events and sensors per cell, daily and for ``all`` days."""
    event_date = utc_date("event_time").cast("string")
    return (
        fires.filter("event_time IS NOT NULL")
        .withColumn("period", explode(array(event_date, lit("all"))))
        .select(
            "period", *cell_xy("longitude", "latitude", level), "event_id", "sensor_id"
        )
        .groupBy("period", "cell_x", "cell_y")
        .agg(
            count("*").alias("readings"),
            count_distinct("event_id").alias("events"),
            count_distinct("sensor_id").alias("sensors"),
        )
    )


def with_celsius(events: DataFrame) -> DataFrame:
    """Add ``temperature_c``, which is null for sensor error codes.

    Satellite and test events are in Fahrenheit. Ground sensors do not report a unit, so Fahrenheit
    is inferred if most of a sensor's valid non-fire readings exceed ``MAX_AIR_TEMPERATURE_C``.
    """
    reading = when(col("temperature") >= MIN_VALID_READING, col("temperature"))
    fahrenheit_sensors = (
        events.filter(is_ground_sensor() & ~is_true(col("is_fire")))
        .groupBy("sensor_id")
        .agg(
            (2 * count_if(reading > MAX_AIR_TEMPERATURE_C) > count(reading)).alias(
                "_fahrenheit"
            )
        )
        .filter("_fahrenheit")
    )
    is_fahrenheit = isnotnull("_fahrenheit") | ~is_ground_sensor()
    celsius = when(is_fahrenheit, (reading - 32) / 1.8).otherwise(reading)
    unit_lookup = materialize(fahrenheit_sensors, "sensor-units")
    events_with_units = lookup_join(
        events, unit_lookup, ["sensor_id"], "arrival_no", "left"
    )
    return events_with_units.select(*events.columns, celsius.alias("temperature_c"))


def get_sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outages during which each ground sensor could not have reported a fire."""
    return detect_outages(read_table(spark, data_dir, "fire_events"))


def audit_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event timeliness metrics for each sensor."""
    return audit_arrivals(read_table(spark, data_dir, "fire_events"))


def count_distinct_fire_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct fire events and sensors per grid cell."""
    return count_distinct_activity(fires_in(spark, data_dir))
