"""Wind cone exposure metrics per fire, per facility and per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    first,
    lit,
    sha1,
    unhex,
)

from firegrid.functions.predicates import box_contains_point, contains_point
from firegrid.functions.text import (
    CATEGORY_TERMS,
    OTHER_CATEGORY,
    category,
    is_simulated,
)
from firegrid.functions.timestamps import utc_date
from firegrid.functions.zones import cone_zone, wind_cone
from firegrid.operators.coverage import covered_area_km2
from firegrid.operators.frames import union_all
from firegrid.operators.geometry import distinct_shapes, join_cones, sum_in_zones
from firegrid.operators.running import running_sum, with_running_aggregates
from firegrid.plans.events import fires_in
from firegrid.sources.buildings import load_facility_table, load_footprint_table
from firegrid.sources.storage import materialize

CATEGORY_COLUMNS = {
    name: name.lower().replace("/", "_") for name in (*CATEGORY_TERMS, OTHER_CATEGORY)
}
_THREAT_TIME_AGGREGATES = {"first_threat": F.min, "last_threat": F.max}


def summarise_impact(fires: DataFrame, facilities: DataFrame) -> DataFrame:
    """Count the facilities in each located fire's cone, by category and in total."""
    shapes = distinct_shapes(
        facilities.withColumn("category", category()),
        *(
            count_if(col("category") == name).alias(column)
            for name, column in CATEGORY_COLUMNS.items()
        ),
    )
    metrics = {name: col(name) for name in CATEGORY_COLUMNS.values()}
    counts = sum_in_zones(
        _select_cones(fires),
        "arrival_no",
        cone_zone(),
        shapes,
        metrics,
        counts=list(metrics),
    )
    return counts.selectExpr("arrival_no", *metrics, f"{' + '.join(metrics)} AS total")


def compute_structure_exposure(fires: DataFrame, footprints: DataFrame) -> DataFrame:
    """Count the footprints in each located fire's cone and flag fires that started inside one."""
    origin = ("cone.x", "cone.y")
    origin_in_box = box_contains_point("box", *origin)
    origin_in_shape = origin_in_box & contains_point("shape", *origin)
    shapes = distinct_shapes(footprints, count("*").alias("copies"))
    metrics = {"structures": col("copies"), "origins": origin_in_shape.cast("int")}
    counts = sum_in_zones(
        _select_cones(fires),
        "arrival_no",
        cone_zone(),
        shapes,
        metrics,
        origin_in_box,
        counts=["copies"],
    )
    return counts.selectExpr(
        "arrival_no", "structures", "origins > 0 AS origin_in_building"
    )


def _select_cones(fires: DataFrame) -> DataFrame:
    return fires.select("arrival_no", wind_cone().alias("cone"))


def rank_by_exposure(fires: DataFrame, facilities: DataFrame) -> DataFrame:
    """Rank threatened facilities by how many distinct non-simulated fires had them in their cone.

    Duplicate geometries have the same exposure, so each is evaluated once. Ranks are derived from
    the small set of distinct fire counts to avoid a global sort of all facilities.
    """
    keyed_facilities = facilities.withColumn("shape_id", unhex(sha1("geometry")))
    shapes = distinct_shapes(
        keyed_facilities,
        first("shape_id").alias("shape_id"),
        count("*").alias("copies"),
    )
    threats = materialize(
        join_cones(_aggregate_daily_cones(fires.filter(~is_simulated())), shapes)
        .groupBy("shape_id", "copies", "day", "event_id")
        .agg(F.sum("events").alias("events"), *_threat_time_columns())
        .groupBy("shape_id", "copies")
        .agg(
            (F.sum("events") + count_distinct("event_id")).alias("fires"),
            count_distinct("day").alias("days"),
            *_threat_time_columns(),
        ),
        "threats",
    )
    tie_counts = threats.groupBy("fires").agg(
        expr("sum(copies) AS tied"), expr("-fires AS rank")
    )
    cumulative = with_running_aggregates(
        tie_counts, [], ["rank"], {"so_far": running_sum(col("tied"))}
    )
    ranked = threats.join(
        cumulative.selectExpr("fires", "so_far - tied + 1 AS place"), "fires"
    )
    return keyed_facilities.join(ranked, "shape_id").select(
        "facility_id", "fires", "days", "first_threat", "last_threat", "place"
    )


def _aggregate_daily_cones(fires: DataFrame) -> DataFrame:
    """Deduplicate cones per day while preserving distinct event counts.

    Most events have a single cone on a single day, so their counts are additive and are stored in
    ``events``. Only events whose records differ in cone inputs or day keep their ``event_id``.
    """
    cone_keys = ["latitude", "longitude", "wind_speed_mph", "wind_direction_deg", "day"]
    time_columns = {"day": utc_date("event_time")} | dict.fromkeys(
        _THREAT_TIME_AGGREGATES, col("event_time")
    )
    records = fires.withColumns(time_columns)
    consistency_checks = [
        f"min({name}) <=> max({name}) AND count({name}) IN (0, count(*))"
        for name in cone_keys
    ]
    events = records.groupBy("event_id").agg(
        expr(" AND ".join(consistency_checks)).alias("alike"),
        *(F.min(name).alias(name) for name in cone_keys),
        *_threat_time_columns(),
    )
    events = materialize(events, "events")
    consistent = (
        events.filter("alike")
        .groupBy(*cone_keys)
        .agg(count("*").alias("events"), *_threat_time_columns())
    )
    conflicting = (
        records.join(events.filter("NOT alike"), "event_id", "left_semi")
        .groupBy("event_id", *cone_keys)
        .agg(lit(0).alias("events"), *_threat_time_columns())
    )
    return materialize(union_all([consistent, conflicting]), "daily-cones").withColumn(
        "cone", wind_cone()
    )


def _threat_time_columns() -> list[Column]:
    return [
        agg_func(name).alias(name) for name, agg_func in _THREAT_TIME_AGGREGATES.items()
    ]


def estimate_daily_risk_area(fires: DataFrame) -> DataFrame:
    """Count located fires per day and estimate the area covered by their cones."""
    cones = fires.filter("event_time IS NOT NULL").select(
        utc_date("event_time").alias("day"), wind_cone().alias("cone")
    )
    daily_counts = cones.groupBy("day").agg(count("*").alias("fires"))
    return daily_counts.join(covered_area_km2(cones, "day"), "day", "left").fillna(
        0.0, "area_km2"
    )


def fire_impact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the medical, education, emergency and other facilities in each fire's cone."""
    return summarise_impact(
        fires_in(spark, data_dir), load_facility_table(spark, data_dir)
    )


def footprint_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all structures in each fire's cone, including non-essential buildings."""
    return compute_structure_exposure(
        fires_in(spark, data_dir), load_footprint_table(spark, data_dir)
    )


def facility_exposure_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank facilities by the number of non-simulated fires that have threatened them."""
    return rank_by_exposure(
        fires_in(spark, data_dir), load_facility_table(spark, data_dir)
    )


def risk_zone_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the area of the union of each day's cones, in square kilometres."""
    return estimate_daily_risk_area(fires_in(spark, data_dir))
