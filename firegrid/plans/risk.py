"""Spatial joins between fires and facilities that generate risk alerts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnull, lit, min_by, sqrt, when

from firegrid.functions import zones
from firegrid.functions.measures import planar_distance
from firegrid.functions.shapes import shape_to_wkt
from firegrid.functions.timestamps import utc_date
from firegrid.operators.frames import totals_per_key
from firegrid.operators.geometry import (
    ZONE_LEVEL,
    distinct_shapes,
    join_cones,
    join_zones,
    readable_shapes,
)
from firegrid.plans.events import fires_in, filter_located_fires
from firegrid.plans.hotspots import detections, load_hotspots
from firegrid.schemas import FIRE_EVENT_SCHEMA
from firegrid.sources.buildings import load_facility_table, read_facilities
from firegrid.sources.files import read_parquet, overwrite_date_partitions, table_path
from firegrid.sources.sorted_table import TiledTable
from firegrid.sources.storage import materialize, create_scratch_dir

# Base buffer radius around a fire, and the approximate factor for converting it to degrees.
BUFFER_RADIUS_M = 500
BUFFER_METRES_PER_DEGREE = 111_000
BUFFER_POWER_MW = 20
"""Radiative power above which a satellite detection's buffer area scales linearly with power."""


def prepare_alert_targets(facilities: DataFrame) -> DataFrame:
    """Return facilities with parseable geometry, with the columns for cone joins and alerts."""
    target_cols = ("facility_id", "building_type", "building_name", "shape", "box")
    return readable_shapes(facilities).select(
        *target_cols, shape_to_wkt().alias("building_geom")
    )


def join_threatened_shapes(
    events: DataFrame, shapes: DataFrame, base_m: float = zones.BASE_LENGTH_M
) -> DataFrame:
    """Join each fire event to the rows whose ``shape`` intersects its wind cone."""
    cones = filter_located_fires(events).withColumn(
        "cone", zones.wind_cone(base_m=base_m)
    )
    return join_cones(cones, shapes)


def risk_alerts(
    events: DataFrame, targets: TiledTable, base_m: float = zones.BASE_LENGTH_M
) -> DataFrame:
    """Return one alert per fire and target in its cone (see :func:`prepare_alert_targets`).

    Only targets near the fires are read, so cost scales with batch size rather than table size.
    """
    cones = filter_located_fires(events).select(
        zones.wind_cone(base_m=base_m).alias("cone")
    )
    nearby_targets = targets.near(cones, zones.cone_zone().box)
    pairs = join_threatened_shapes(events, nearby_targets, base_m).drop(
        "cone", "shape", "box", "is_fire"
    )
    return pairs.withColumnsRenamed({"latitude": "fire_lat", "longitude": "fire_lon"})


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``, keeping the first arrival and all rows with a null ID.

    Each column is aggregated separately so that unused columns are pruned before the shuffle.
    """
    null_id_key = when(isnull("event_id"), col("arrival_no"))
    first_values = [
        min_by(name, "arrival_no").alias(name)
        for name in events.drop("event_id").columns
    ]
    return (
        events.groupBy("event_id", null_id_key)
        .agg(*first_values)
        .select(*events.columns)
    )


def build_buffer_alerts(points: DataFrame, facilities: DataFrame) -> DataFrame:
    """Join each point to the facilities that intersect its ``radius_m`` buffer."""
    buffer = zones.disc(
        "longitude", "latitude", col("radius_m") / BUFFER_METRES_PER_DEGREE
    )
    shapes = readable_shapes(facilities)
    return join_zones(points.withColumn("disc", buffer), zones.disc_zone(), shapes)


def count_intersections(
    perimeters: DataFrame, buildings: DataFrame, level: int = ZONE_LEVEL
) -> DataFrame:
    """Count buildings intersecting ``disc`` per ``fire_id``, with the grand total on each row."""
    shapes = distinct_shapes(buildings, count("*").alias("intersections"))
    pairs = join_zones(perimeters, zones.disc_zone(), shapes, level)
    matches = pairs.select("fire_id", "intersections")
    counts = materialize(
        totals_per_key(perimeters.select("fire_id"), matches), "intersections"
    )
    return counts.withColumn(
        "total_intersections", counts.agg(F.sum("intersections")).scalar()
    )


def backfill_alerts(
    spark: SparkSession,
    events: str,
    facilities: str,
    output: str,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Recompute alerts from the event history and return the date-partitioned output table.

    Only partitions from ``first_day`` to ``last_day`` (all by default) are overwritten. Events are
    deduplicated over the full history, so a day's alerts do not depend on the date range.
    """
    history = deduplicate_events(
        read_parquet(spark, events, FIRE_EVENT_SCHEMA, "event history")
    )
    shapes = readable_shapes(read_facilities(spark, facilities))
    cones = (
        filter_located_fires(history)
        .select("arrival_no", "event_id", "event_time", zones.wind_cone().alias("cone"))
        .withColumn("event_date", utc_date("event_time"))
        .filter(f"event_date BETWEEN DATE'{first_day}' AND DATE'{last_day}'")
    )
    alerts = join_cones(materialize(cones, "first-fires"), shapes).select(
        "arrival_no",
        "facility_id",
        "event_id",
        "event_time",
        "event_date",
        "building_type",
        "building_name",
    )
    return overwrite_date_partitions(alerts, output, "event_date", first_day, last_day)


def wind_cones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the triangular downwind risk zone for each fire."""
    return (
        fires_in(spark, data_dir)
        .withColumns(
            {"length_m": zones.cone_length_m(), "travel_deg": zones.travel_deg()}
        )
        .withColumn("cone", zones.cone_from_bearing(col("length_m"), col("travel_deg")))
        .withColumn("shape", zones.cone_shape())
        .select(
            "arrival_no",
            "length_m",
            "travel_deg",
            *zones.far_corner_columns(),
            shape_to_wkt().alias("cone_wkt"),
        )
    )


def risk_alert_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill alerts for the full deduplicated event history, partitioned by date."""
    events_path = table_path(data_dir, "fire_events")
    facilities_path = table_path(data_dir, "facilities")
    return backfill_alerts(
        spark,
        events_path,
        facilities_path,
        f"{create_scratch_dir(spark, 'backfill')}/alerts",
    )


def fire_buffer_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facilities within 500 metres of each fire, regardless of wind."""
    fires = fires_in(spark, data_dir).withColumn("radius_m", lit(BUFFER_RADIUS_M))
    distance = planar_distance("longitude", "latitude", "centroid_lon", "centroid_lat")
    return build_buffer_alerts(fires, load_facility_table(spark, data_dir)).select(
        "arrival_no",
        "facility_id",
        "event_id",
        "building_name",
        distance.alias("distance_deg"),
    )


def hotspot_buffer_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facilities in each satellite detection's buffer, sized by radiative power."""
    radius_scale = sqrt(greatest(col("frp") / BUFFER_POWER_MW, lit(1.0)))
    hotspots = materialize(detections(load_hotspots(spark, data_dir)), "detections")
    buffered_hotspots = hotspots.withColumn("radius_m", BUFFER_RADIUS_M * radius_scale)
    detail_cols = ("acquired_at", "frp", "radius_m", "building_type", "building_name")
    pairs = build_buffer_alerts(buffered_hotspots, load_facility_table(spark, data_dir))
    return pairs.select("detection_id", "facility_id", *detail_cols)
