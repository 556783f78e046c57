"""Backtest wind cone forecasts against subsequent satellite fire detections."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    count,
    explode,
    expr,
    hypot,
    lit,
    radians,
    sin,
    try_divide,
)

from firegrid.functions.shapes import make_box, point_box
from firegrid.functions.sphere import METRES_PER_DEGREE
from firegrid.functions.text import is_simulated
from firegrid.functions.timestamps import (
    DAY_S,
    time_bucket_index,
    seconds_between,
    utc_date,
)
from firegrid.functions.zones import HALF_ANGLE_DEG, cone_length_m
from firegrid.operators.frames import union_all
from firegrid.operators.geometry import ZONE_LEVEL
from firegrid.operators.spatial_join import spatial_join
from firegrid.plans.events import fires_in
from firegrid.plans.hotspots import load_hotspots, get_confident_detections
from firegrid.sources.storage import materialize

_COUNT_COLUMNS = ("fires", "followed", "pairs", "downwind", "upwind")


def backtest_cones(
    fires: DataFrame, hotspots: DataFrame, horizon_s: int = DAY_S
) -> DataFrame:
    """Compute daily cone hit rates over ``horizon_s`` for non-simulated fires with known wind.

    Each fire is joined to the detections within its cone's length. A predictive cone contains more
    of them (``downwind``) than its mirror image does (``upwind``). Duplicate fires are joined once.
    """
    forecasts = (
        fires.dropna(subset=["event_id", "event_time", "wind_direction_deg"])
        .filter((col("wind_speed_mph") > 0) & ~is_simulated())
        .withColumn("reach", cone_length_m() / METRES_PER_DEGREE)
        .groupBy("event_time", "longitude", "latitude", "wind_direction_deg", "reach")
        .agg(F.min("arrival_no").alias("forecast"), count("*").alias("copies"))
        .withColumn("day", utc_date("event_time"))
    )
    forecasts = materialize(forecasts, "forecasts")
    detections = get_confident_detections(hotspots).selectExpr(
        "acquired_at", "longitude AS x", "latitude AS y"
    )
    outcomes = (
        _join_forecasts_to_detections(forecasts, detections.distinct(), horizon_s)
        .groupBy("day", "forecast", col("copies").alias("followed"))
        .agg(
            F.sum("copies").alias("pairs"),
            expr("sum(copies) FILTER (WHERE in_a_cone AND windward <= 0) AS downwind"),
            expr("sum(copies) FILTER (WHERE in_a_cone AND windward >= 0) AS upwind"),
        )
    )
    return (
        union_all([forecasts.selectExpr("day", "copies AS fires"), outcomes])
        .groupBy("day")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS))
        .withColumn("hit_rate", try_divide("downwind", "pairs"))
    )


def _join_forecasts_to_detections(
    forecasts: DataFrame, detections: DataFrame, horizon_s: int
) -> DataFrame:
    """Join forecasts to later nearby detections, adding ``windward`` distance and ``in_a_cone``."""
    lon_radius = "reach / cos(radians(latitude))"
    search_box = make_box(
        f"longitude - {lon_radius}",
        "latitude - reach",
        f"longitude + {lon_radius}",
        "latitude + reach",
    )
    time_bucket = time_bucket_index("event_time", horizon_s)
    forecast_boxes = forecasts.select("*", search_box.alias("around"))
    forecast_boxes = forecast_boxes.withColumn(
        "period", explode(array(time_bucket, time_bucket + 1))
    )
    detection_boxes = detections.withColumns(
        {
            "spot": point_box("x", "y"),
            "period": time_bucket_index("acquired_at", horizon_s),
        }
    )
    east = expr("(x - longitude) * cos(radians(latitude))")
    north = expr("y - latitude")
    wind_angle = radians("wind_direction_deg")
    half_angle = math.radians(HALF_ANGLE_DEG)
    crosswind_dist = F.abs(east * cos(wind_angle) - north * sin(wind_angle))
    along_wind_dist = F.abs("windward")
    in_either_cone = (crosswind_dist <= along_wind_dist * math.tan(half_angle)) & (
        along_wind_dist <= col("reach") * math.cos(half_angle)
    )
    delay_s = seconds_between("event_time", "acquired_at")
    return (
        spatial_join(
            forecast_boxes, detection_boxes, "around", "spot", ZONE_LEVEL, ["period"]
        )
        .filter(
            (0 < delay_s)
            & (delay_s <= horizon_s)
            & (hypot(east, north) <= col("reach"))
        )
        .withColumn("windward", east * sin(wind_angle) + north * cos(wind_angle))
        .withColumn("in_a_cone", in_either_cone)
    )


def cone_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of detections downwind and upwind of fires over the following 24 hours."""
    return backtest_cones(fires_in(spark, data_dir), load_hotspots(spark, data_dir))
