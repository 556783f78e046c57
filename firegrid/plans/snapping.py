"""Snap points of interest (POIs) that fall just outside buildings to the nearest footprint."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from firegrid.functions.predicates import box_contains_point, contains_point
from firegrid.functions.shapes import make_box, shape_edges_sql
from firegrid.functions.sphere import METRES_PER_DEGREE
from firegrid.functions.values import is_valid_position
from firegrid.operators.frames import compute_once
from firegrid.operators.geometry import FOOTPRINT_LEVEL, distinct_shapes
from firegrid.operators.hot_keys import with_key_aggregates, with_key_values
from firegrid.operators.spatial_join import spatial_join
from firegrid.sources.buildings import load_footprint_table
from firegrid.sources.files import read_table
from firegrid.sources.storage import materialize

SNAP_DISTANCE_M = 30.0
TIE_TOLERANCE_M = 0.001


def snap_points(
    pois: DataFrame, footprints: DataFrame, radius_m: float = SNAP_DISTANCE_M
) -> DataFrame:
    """Find footprints within ``radius_m`` of each distinct point not strictly inside a footprint.

    ``distance_m`` is the minimum distance, and ``footprint_id`` is the lowest ID among candidates
    within a millimetre of that minimum. Duplicate coordinates and shapes are measured only once.
    """
    points = (
        pois.filter(is_valid_position("lat", "lon"))
        .select("id", "lat", "lon")
        .distinct()
    )
    points = materialize(points.withColumn("spot", struct("lat", "lon")), "points")
    dlat = f"{radius_m * (1 + 1e-6) / METRES_PER_DEGREE!r}D"
    dlon = f"{dlat} / cos(radians(lat))"
    search_box = make_box(
        f"lon - {dlon}", f"lat - {dlat}", f"lon + {dlon}", f"lat + {dlat}"
    )
    locations = points.drop("id").distinct().withColumn("reach", search_box)
    shapes = distinct_shapes(
        footprints, count("*").alias("copies"), F.min("footprint_id").alias("first_id")
    )
    candidates = spatial_join(locations, shapes, "reach", "box", FOOTPRINT_LEVEL)
    is_inside = box_contains_point("box", "lon", "lat") & contains_point(
        "shape", "lon", "lat"
    )
    distances = compute_once(
        candidates, "metres", when(is_inside, -1.0).otherwise(_boundary_distance_m())
    )
    pairs = distances.filter(col("metres") <= radius_m).select(
        "spot", "metres", "copies", "first_id"
    )

    min_distance_agg = {"distance_m": F.min("metres")}
    nearest = (
        with_key_aggregates(
            materialize(pairs, "snap-pairs"), "spot", "first_id", min_distance_agg
        )
        .groupBy("spot", "distance_m")
        .agg(
            F.sum("copies").alias("candidates"),
            expr(
                f"min(first_id) FILTER (WHERE metres <= distance_m + {TIE_TOLERANCE_M}) AS first_id"
            ),
        )
    )
    return (
        with_key_values(points, "spot", "id", nearest)
        .filter("nvl(distance_m, 0) >= 0")
        .fillna(0, ["candidates"])
        .selectExpr(
            "id", "lat", "lon", "candidates", "distance_m", "first_id AS footprint_id"
        )
    )


def _boundary_distance_m() -> Column:
    """Return the distance from ``lon``/``lat`` to the nearest edge in a local planar projection."""
    lon_scale = "cos(radians(lat))"
    dx = f"(_e.x2 - _e.x1) * {lon_scale}"
    dy = "(_e.y2 - _e.y1)"
    offsets = [
        (f"(lon - _e.x{endpoint}) * {lon_scale}", f"(lat - _e.y{endpoint})")
        for endpoint in (1, 2)
    ]
    dot_products = [f"{x} * {dx} + {y} * {dy}" for x, y in offsets]
    cross_product = (
        f"abs((_e.x2 - _e.x1) * (lat - _e.y1) - {dy} * (lon - _e.x1)) * {lon_scale}"
    )
    distance_deg = f"""CASE
        WHEN {dot_products[0]} <= 0 THEN hypot({", ".join(offsets[0])})
        WHEN {dot_products[1]} >= 0 THEN hypot({", ".join(offsets[1])})
        ELSE {cross_product} / hypot({dx}, {dy})
    END"""
    min_distance_deg = expr(
        f"array_min(transform({shape_edges_sql('shape')}, _e -> {distance_deg}))"
    )
    return min_distance_deg * METRES_PER_DEGREE


def snap_pois_to_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest footprint within 30 metres of each POI not inside any footprint."""
    return snap_points(
        read_table(spark, data_dir, "pois"), load_footprint_table(spark, data_dir)
    )
