"""Calibrate ground sensor temperatures against the weather service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    create_map,
    explode,
    expr,
    lit,
    min_by,
    unix_micros,
)

from firegrid.functions.text import is_ground_sensor
from firegrid.functions.timestamps import HOUR_S, MICROS_PER_SECOND
from firegrid.functions.values import is_valid_position
from firegrid.operators.hot_keys import with_key_values
from firegrid.operators.running import asof_join, row_position, with_running_aggregates
from firegrid.plans.weather import flatten_weather, weather_cell
from firegrid.sources.files import read_table, repartition_small_scan
from firegrid.sources.storage import materialize

MAX_GAP_S = HOUR_S


def calibrate(
    events: DataFrame, responses: DataFrame, max_gap_s: int = MAX_GAP_S
) -> DataFrame:
    """Infer each ground sensor's ``unit`` and ``offset_c`` from its non-fire readings.

    The offset is the exact median of the reading minus the weather service temperature. The unit is
    the one with the smaller absolute offset, or Celsius on a tie. Both are null if ``compared``
    is 0, meaning that no reading had a baseline.
    """
    readings = events.dropna(subset=["event_time", "temperature"]).filter(
        ~col("is_fire") & is_valid_position() & is_ground_sensor()
    )
    matched_readings = materialize(
        _with_baseline(readings, responses, max_gap_s), "baselines"
    )
    best_fit = expr(
        "min(struct(abs(median), unit, round(median, 3) AS offset_c)) AS best"
    )
    calibrations = (
        _median_offsets(matched_readings).groupBy("sensor_id", "compared").agg(best_fit)
    )
    return (
        readings.groupBy("sensor_id")
        .agg(count("*").alias("readings"))
        .join(calibrations, "sensor_id", "left")
        .fillna(0, ["compared"])
        .select("sensor_id", "readings", "compared", "best.unit", "best.offset_c")
    )


def _to_celsius(fahrenheit: str) -> Column:
    return (col(fahrenheit) - 32) / 1.8


def _with_baseline(
    readings: DataFrame, responses: DataFrame, max_gap_s: int
) -> DataFrame:
    """Add ``baseline`` from the cell's nearest-in-time complete response; drop unmatched readings.

    Each row is duplicated with a negated timestamp so that one as-of join searches both directions.
    """

    def explode_directions(
        df: DataFrame, time_column: str, *columns: Column | str
    ) -> DataFrame:
        df = df.withColumn("way", explode(lit([1, -1])))
        signed_time = (col("way") * unix_micros(time_column)).alias("time")
        return df.select(weather_cell().alias("cell"), "way", signed_time, *columns)

    reading_columns = ["arrival_no", "sensor_id", "temperature"]
    weather = flatten_weather(responses.filter(is_valid_position())).filter("complete")
    weather = explode_directions(weather, "fetched_at", "response_no", "temperature_f")
    probes = explode_directions(readings, "event_time", *reading_columns)
    nearest_temperature = min_by(
        _to_celsius("latest.temperature_f"), expr("struct(gap, ~latest.response_no)")
    )
    return (
        asof_join(probes, weather, ["cell", "way"], "time", ["time", "response_no"])
        .withColumn("gap", expr("time - latest.time"))
        .filter(col("gap") <= max_gap_s * MICROS_PER_SECOND)
        .groupBy(*reading_columns)
        .agg(nearest_temperature.alias("baseline"))
    )


def _median_offsets(matched_readings: DataFrame) -> DataFrame:
    """Compute median offsets by rank so that no task holds all readings of a high-volume sensor."""
    unit_entries = [
        lit("celsius"),
        col("temperature"),
        lit("fahrenheit"),
        _to_celsius("temperature"),
    ]
    offsets = matched_readings.select(
        "*", explode(create_map(*unit_entries)).alias("unit", "read")
    )
    offsets = offsets.selectExpr(
        "sensor_id", "unit", "read - baseline AS offset", "arrival_no"
    )
    aggregates = {"rank": row_position()}
    ranked = with_running_aggregates(
        offsets, ["sensor_id", "unit"], ["offset", "arrival_no"], aggregates
    )
    reading_counts = matched_readings.groupBy("sensor_id").agg(
        count("*").alias("compared")
    )
    return (
        with_key_values(ranked, "sensor_id", "arrival_no", reading_counts)
        .filter("2 * rank BETWEEN compared AND compared + 2")
        .groupBy("sensor_id", "unit", "compared")
        .agg(avg("offset").alias("median"))
    )


def sensor_calibration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ground sensor's inferred temperature unit and calibration offset."""
    responses = repartition_small_scan(read_table(spark, data_dir, "weather_responses"))
    return calibrate(read_table(spark, data_dir, "fire_events"), responses)
