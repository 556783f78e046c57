"""Parse the satellite hotspot feed and deduplicate detections across polls."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from firegrid.functions.grid import WEATHER_LEVEL, cell_xy
from firegrid.functions.identity import detection_dedup_key, uuid5
from firegrid.functions.timestamps import acquisition_time, utc_date
from firegrid.functions.values import Region, is_true, parse_number, is_valid_position
from firegrid.operators.frames import compute_once, first_per_key, union_all
from firegrid.operators.running import row_position, with_running_aggregates
from firegrid.plans.weather import with_weather_as_of
from firegrid.schemas import HOTSPOT_ROW_SCHEMA
from firegrid.sources.append_table import AppendTable
from firegrid.sources.files import (
    export_csv,
    read_csv,
    read_table,
    repartition_small_scan,
    write_csv,
)
from firegrid.sources.storage import (
    UniquePath,
    materialize,
    require_path,
    create_scratch_dir,
)

FEED_REGION = Region(west=-124.0, south=32.0, east=-114.0, north=42.0)
LOW_CONFIDENCE = "low"
NO_CONFIDENCE = "n/a"
SATELLITE_SENSOR_PREFIX = "nasa_viirs_"
DETECTION_KEY = ["latitude", "longitude", "acquired_at"]
NEW_POLLS_FROM = datetime(2026, 8, 10, 12, tzinfo=UTC)
ROW_NUMBERS_PER_SECOND = 10**9


def land_poll(
    spark: SparkSession, download: str, polls: str, polled_at: datetime | None = None
) -> None:
    """Ingest a raw feed CSV into the ``polls`` landing directory; ``polled_at`` defaults to now.

    Columns are matched by header name, and missing columns are filled with nulls. Row numbers
    are offset by the poll timestamp, so later polls have higher numbers.
    """
    polled_at = polled_at or datetime.now(UTC)
    raw_rows = spark.read.csv(
        require_path(spark, download, "downloaded poll"), header=True
    )
    raw_rows = materialize(
        raw_rows.withColumn("_read_no", monotonically_increasing_id()), "poll"
    )
    missing_cols = {
        name: lit(None).cast("string")
        for name in HOTSPOT_ROW_SCHEMA
        if name not in raw_rows.columns
    }
    row_offset = int(polled_at.timestamp() * ROW_NUMBERS_PER_SECOND)
    numbered_rows = with_running_aggregates(
        raw_rows, [], ["_read_no"], {"_position": row_position()}
    ).withColumns(
        {
            **missing_cols,
            "row_no": col("_position") + row_offset,
            "polled_at": lit(polled_at),
        }
    )
    staging_dir = UniquePath(spark, polls, "_poll-")
    write_csv(numbered_rows.select(*HOTSPOT_ROW_SCHEMA), staging_dir.path)
    staging_dir.publish(f"{polls}/{staging_dir.name.lstrip('_')}")


def read_hotspots(spark: SparkSession, path: str) -> DataFrame:
    """Read landed polls from CSV files with headers, keeping all feed columns as strings."""
    return read_csv(spark, path, HOTSPOT_ROW_SCHEMA, "satellite polls")


def load_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived polls from a data directory."""
    return repartition_small_scan(read_table(spark, data_dir, "hotspot_rows"))


def parse_hotspots(raw_rows: DataFrame) -> DataFrame:
    """Parse numeric columns, derive ``acquired_at`` and fill null confidence values."""
    position = struct(
        *(parse_number(name).alias(name) for name in ("latitude", "longitude"))
    )
    return compute_once(raw_rows, "position", position).select(
        "row_no",
        "polled_at",
        "acq_date",
        "acq_time",
        "position.*",
        *(parse_number(name).alias(name) for name in ("frp", "brightness")),
        acquisition_time().alias("acquired_at"),
        coalesce("confidence", lit(NO_CONFIDENCE)).alias("confidence"),
    )


def is_confident() -> Column:
    """Return a predicate that rejects a parsed row only if its confidence is exactly ``low``."""
    return col("confidence") != LOW_CONFIDENCE


def hotspot_status(region: Region = FEED_REGION) -> Column:
    """Return a parsed row's validation status: ``ok`` or the first rejection reason."""
    return (
        when(~is_true(is_valid_position()), "bad_position")
        .when(isnull("acquired_at"), "bad_time")
        .when(~region.holds(), "outside")
        .when(~is_confident(), "low_confidence")
        .otherwise("ok")
    )


def with_detection_identity(raw_rows: DataFrame) -> DataFrame:
    """Add the ``identity`` deduplication key, dropping rows for which it cannot be built."""
    dedup_key = detection_dedup_key().alias("identity")
    return (
        parse_hotspots(raw_rows.dropna(subset=["acq_date", "acq_time"]))
        .filter(is_valid_position())
        .select(dedup_key, "row_no", "polled_at", "latitude", "longitude", "confidence")
    )


def with_event_id(keyed_rows: DataFrame) -> DataFrame:
    """Prepend an ``event_id`` column containing the UUIDv5 of ``identity``."""
    return keyed_rows.select(uuid5("identity").alias("event_id"), "*")


def to_fire_events(first_rows: DataFrame, weather_by_cell: DataFrame) -> DataFrame:
    """Convert confident, deduplicated detections to fire events with weather as of poll time."""
    confident_rows = first_rows.filter(is_confident())
    return with_event_id(
        with_weather_as_of(confident_rows, "polled_at", weather_by_cell)
    ).selectExpr(
        "row_no AS arrival_no",
        "polled_at AS received_at",
        "event_id",
        "polled_at AS event_time",
        f"concat('{SATELLITE_SENSOR_PREFIX}', confidence) AS sensor_id",
        "latitude",
        "longitude",
        "temperature_f AS temperature",
        "true AS is_fire",
        "wind_speed_mph",
        "wind_direction_deg",
        "humidity_percent",
    )


def get_confident_detections(raw_rows: DataFrame) -> DataFrame:
    """Return confident rows with a valid position and time, with ``row_no`` as ``detection_id``."""
    valid_rows = parse_hotspots(raw_rows).filter(is_valid_position() & is_confident())
    return (
        compute_once(valid_rows, "acquired_at", col("acquired_at"))
        .filter("acquired_at IS NOT NULL")
        .selectExpr("row_no AS detection_id", *DETECTION_KEY, "frp", "brightness")
    )


def detections(raw_rows: DataFrame) -> DataFrame:
    """Deduplicate confident detections by position and acquisition time, keeping the first."""
    return first_per_key(
        get_confident_detections(raw_rows), DETECTION_KEY, ["detection_id"]
    )


def register_new_detections(raw_rows: DataFrame, seen_ids_path: str) -> DataFrame:
    """Return the first row of each unseen detection and append its ID to ``seen_ids_path``."""
    seen_ids = AppendTable(raw_rows.sparkSession, seen_ids_path, {"event_id": "string"})
    first_rows = with_event_id(
        first_per_key(with_detection_identity(raw_rows), ["identity"], ["row_no"])
    )
    new_detections = first_rows.drop("identity").join(
        seen_ids.read(), "event_id", "left_anti"
    )
    new_detections = materialize(new_detections, "unseen")
    seen_ids.append(new_detections)
    return new_detections


def count_poll_outcomes(raw_rows: DataFrame) -> DataFrame:
    """Count each poll's rows by outcome; the four outcome counts sum to ``delivered``."""
    keyed_rows = materialize(with_detection_identity(raw_rows), "identified")
    first_rows = first_per_key(keyed_rows, ["identity"], ["row_no"])
    stage_flags = [
        raw_rows.selectExpr("polled_at", "true AS is_row"),
        keyed_rows.selectExpr("polled_at", "true AS is_usable"),
        first_rows.select("polled_at", is_confident().alias("is_published")),
    ]
    count_exprs = {
        "delivered": "count(is_row)",
        "unusable": "count(is_row) - count(is_usable)",
        "repeated": "count(is_usable) - count(is_published)",
        "low_confidence": "count_if(NOT is_published)",
        "published": "count_if(is_published)",
    }
    per_poll = union_all(stage_flags).groupBy("polled_at")
    return per_poll.agg(
        *(F.expr(expr).alias(name) for name, expr in count_exprs.items())
    )


def hotspot_poll_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid, duplicate, low-confidence and published rows in each satellite poll."""
    return count_poll_outcomes(load_hotspots(spark, data_dir))


def hotspot_region_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every feed row and add its validation status."""
    parsed_rows = parse_hotspots(
        read_hotspots(spark, export_csv(spark, data_dir, "hotspot_rows"))
    )
    columns = ("row_no", "latitude", "longitude", "frp", "acquired_at", "confidence")
    return parsed_rows.select(*columns, hotspot_status().alias("status"))


def hotspot_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detection's event ID, first occurrence and occurrence count across polls."""
    first_seen = F.min(struct("row_no", "polled_at", "confidence"))
    return with_event_id(
        with_detection_identity(load_hotspots(spark, data_dir))
        .groupBy("identity")
        .agg(first_seen.alias("first"), count("*").alias("times_seen"))
        .selectExpr(
            "identity",
            "first.row_no AS first_row_no",
            "first.polled_at AS first_polled_at",
            "first.confidence",
            "times_seen",
        )
        .withColumn("publishable", is_confident())
    )


def hotspot_unseen_batch(
    spark: SparkSession, data_dir: str, cutoff: datetime = NEW_POLLS_FROM
) -> DataFrame:
    """Return the detections first seen in polls at or after ``cutoff``."""
    raw_rows = load_hotspots(spark, data_dir)
    seen_ids_path = create_scratch_dir(spark, "seen-ids")
    register_new_detections(raw_rows.filter(col("polled_at") < cutoff), seen_ids_path)
    return register_new_detections(
        raw_rows.filter(col("polled_at") >= cutoff), seen_ids_path
    )


def hotspot_intensity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fire radiative power (FRP) by day and grid cell, for sizing fires on the map."""
    frp_desc_key = struct(isnull("frp"), -col("frp"), "detection_id")
    return (
        detections(load_hotspots(spark, data_dir))
        .groupBy(
            utc_date("acquired_at").alias("acquired_on"),
            *cell_xy("longitude", "latitude", WEATHER_LEVEL),
        )
        .agg(
            count("*").alias("detections"),
            F.sum("frp").alias("total_frp"),
            F.max("frp").alias("max_frp"),
            F.max("brightness").alias("max_brightness"),
            F.min(frp_desc_key)["detection_id"].alias("strongest_id"),
        )
    )
