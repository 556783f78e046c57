"""Decode stored geometry, and join shapes with zones and points.

Decoded rows have the columns ``shape``, ``box``, ``centroid_lon``, ``centroid_lat`` and
``area_deg2``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    inline,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from firegrid.functions.grid import point_to_cell, z_order
from firegrid.functions.measures import measure_shape, measure_wkb
from firegrid.functions.predicates import boxes_overlap, contains_point
from firegrid.functions.shapes import make_box, point_box, shape_from_wkt
from firegrid.functions.sphere import (
    METRES_PER_DEGREE,
    great_circle_m,
    max_longitude_delta,
)
from firegrid.functions.zones import Zone, cone_zone
from firegrid.operators.frames import compute_once, filter_without_pushdown
from firegrid.operators.running import row_position, with_running_aggregates
from firegrid.operators.spatial_join import BLOCK_ROWS, spatial_join
from firegrid.sources.storage import materialize

ZONE_LEVEL = 15
"""Grid level for zone joins: cells are about 1 km wide, the size of a typical cone."""
FOOTPRINT_LEVEL = 18
"""Grid level for footprint joins: cells are about 140 m wide, the size of a few houses."""
MAX_GROUP_ROWS = 50_000
"""Approximate maximum number of rows with identical zones that are tested as one group."""
BUNDLE_ROWS = 24
"""Neighbouring shapes per bundle; a bundle fully inside a zone is aggregated as a single row."""
BUNDLING_THRESHOLD_FACTOR = 10
"""Bundling only pays off when the total zone count exceeds this multiple of ``crowd``."""


def with_measures(df: DataFrame, measures: Column) -> DataFrame:
    """Expand the ``measures`` struct into columns that can be filtered without recomputing it."""
    return df.select("*", inline(array(measures)))


def with_shape(df: DataFrame) -> DataFrame:
    """Decode the shape from ``geometry`` (WKB), falling back to ``wkt``; null if unparseable."""
    wkt_shape = shape_from_wkt("wkt") if "wkt" in df.columns else None
    if "geometry" not in df.columns:
        return with_measures(df, measure_shape(wkt_shape))
    return with_measures(df, measure_wkb("geometry", wkt_shape))


def readable_shapes(df: DataFrame) -> DataFrame:
    """Replace WKB or WKT with the decoded shape, dropping rows that cannot be parsed."""
    return with_shape(df).filter("box IS NOT NULL").drop("geometry", "wkt")


def distinct_shapes(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Like :func:`readable_shapes`, but return one row of ``aggregates`` per raw geometry value.

    Used before joins that count shapes, so duplicates are decoded and tested only once.
    """
    geometry_cols = [name for name in ("geometry", "wkt") if name in df.columns]
    return readable_shapes(df.groupBy(*geometry_cols).agg(*aggregates))


def filter_in_zone(shapes: DataFrame, zone: Zone) -> DataFrame:
    """Return the rows whose shape overlaps or touches a constant zone."""
    candidates = shapes.withColumn("_zone", zone.box).filter(
        boxes_overlap("_zone", "box")
    )
    return filter_without_pushdown(candidates.drop("_zone"), zone.inside | zone.exact)


def join_zones(
    df: DataFrame,
    zone: Zone,
    shapes: DataFrame,
    level: int = ZONE_LEVEL,
    keep_shape: Column | bool = False,
) -> DataFrame:
    """Join each row to every shape that its zone overlaps or touches.

    Most pairs are resolved by the bounding box alone. To avoid copying geometry, their ``shape`` is
    null unless the ``keep_shape`` condition is true.
    """
    candidates = spatial_join(
        df.withColumn("_zone", zone.box), shapes, "_zone", "box", level
    )
    return _filter_intersecting(candidates, zone, keep_shape)


def _filter_intersecting(
    candidates: DataFrame, zone: Zone, keep_shape: Column | bool
) -> DataFrame:
    shape_if_needed = when(~zone.inside | keep_shape, col("shape"))
    pairs = compute_once(
        candidates.filter(zone.near).drop("_zone"), "shape", shape_if_needed
    )
    return pairs.filter(isnull("shape") | zone.exact)


def join_cones(cones: DataFrame, shapes: DataFrame) -> DataFrame:
    """Like :func:`join_zones`, using each row's ``cone`` as its zone."""
    return join_zones(compute_once(cones, "cone", col("cone")), cone_zone(), shapes)


def sum_in_zones(
    df: DataFrame,
    key: str,
    zone: Zone,
    shapes: DataFrame,
    amounts: Mapping[str, Column],
    keep_shape: Column | bool = False,
    counts: Sequence[str] = (),
    crowd: int = BLOCK_ROWS,
) -> DataFrame:
    """Add the sums of ``amounts`` over the shapes intersecting each row's zone, defaulting to 0.

    Rows that differ only in their unique ``key`` are grouped before the join. Each group collects
    its keys, which avoids a skewed join back on the zone, and salting keeps the key list short.

    ``counts`` names the shape columns that the amounts simply sum. If it is given and a cell has
    more than ``crowd`` zones, neighbouring shapes are pre-aggregated into bundles, and only bundles
    on a zone's boundary are expanded into individual shapes.
    """
    group_cols = df.drop(key).columns
    num_zones = df.count()
    salt = pmod(xxhash64(key), lit(num_zones // MAX_GROUP_ROWS + 1))
    groups = df.groupBy(*group_cols, salt.alias("_salt")).agg(
        F.min(key).alias("_pile"), collect_list(key).alias("_keys")
    )
    groups = materialize(groups, "piles")
    zones = groups.drop("_keys").withColumn("_zone", zone.box)
    cell_counts = zones.groupBy(
        point_to_cell("_zone.min_x", "_zone.min_y", ZONE_LEVEL)
    ).count()
    hot_cells = cell_counts.filter(col("count") > crowd)
    if (
        counts
        and num_zones > BUNDLING_THRESHOLD_FACTOR * crowd
        and not hot_cells.isEmpty()
    ):
        bundles = spatial_join(
            zones, _bundle_shapes(shapes, counts), "_zone", "box", ZONE_LEVEL
        )
        parts = when(zone.inside & ~lit(keep_shape), col("_whole")).otherwise(
            col("_parts")
        )
        candidates = bundles.filter(zone.near).select(*zones.columns, inline(parts))
        candidates = candidates.filter(boxes_overlap("_zone", "box"))
    else:
        candidates = spatial_join(zones, shapes, "_zone", "box", ZONE_LEVEL)
    sum_exprs = (F.sum(amount).alias(name) for name, amount in amounts.items())
    sums = (
        _filter_intersecting(candidates, zone, keep_shape)
        .groupBy("_pile")
        .agg(*sum_exprs)
    )
    group_totals = groups.join(sums, "_pile", "left").fillna(0, list(amounts))
    return group_totals.select(explode("_keys").alias(key), *group_cols, *amounts)


def _bundle_shapes(shapes: DataFrame, counts: Sequence[str]) -> DataFrame:
    """Bundle shapes in Z-order, with members in ``_parts`` and their aggregate in ``_whole``."""
    corner = "box.min_x", "box.min_y"
    indexed = shapes.select(
        "box",
        "shape",
        *counts,
        point_to_cell(*corner, ZONE_LEVEL).alias("_cell"),
        z_order(*corner).alias("_along"),
        xxhash64("shape").alias("_tie"),
    )
    position_agg = {"_no": row_position()}
    indexed = with_running_aggregates(
        materialize(indexed, "shapes"), ["_cell"], ["_along", "_tie"], position_agg
    )
    bounds = "min(box.min_x)", "min(box.min_y)", "max(box.max_x)", "max(box.max_y)"
    box = make_box(*bounds).alias("box")
    null_shape = lit(None).cast(shapes.schema["shape"].dataType).alias("shape")
    summary = struct(box, null_shape, *(F.sum(name).alias(name) for name in counts))
    parts = collect_list(struct("box", "shape", *counts))
    bundles = indexed.groupBy("_cell", expr(f"_no DIV {BUNDLE_ROWS}"))
    bundles = bundles.agg(box, array(summary).alias("_whole"), parts.alias("_parts"))
    return bundles.select("box", "_whole", "_parts")


def join_contained(
    points: DataFrame, shapes: DataFrame, lon: str, lat: str
) -> DataFrame:
    """Join each point to every shape that strictly contains it."""
    point_boxes = points.withColumn("_spot", point_box(lon, lat))
    candidates = spatial_join(point_boxes, shapes, "_spot", "box", FOOTPRINT_LEVEL)
    return filter_without_pushdown(
        candidates.drop("_spot"), contains_point("shape", lon, lat)
    )


def join_within_distance(
    left: DataFrame,
    right: DataFrame,
    left_coords: tuple[str, str],
    right_coords: tuple[str, str],
    max_distance_m: float,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join ``(lon, lat)`` points that match on ``keys`` and are within ``max_distance_m``."""
    lon, lat = left_coords
    radius_m = max_distance_m * (1 + 1e-6) + 1e-6
    dlat = radius_m / METRES_PER_DEGREE
    # A circle that crosses the antimeridian is searched a second time on the other side.
    centres = f"""if(_east < 180 AND abs({lon}) + _east >= 180,
        array({lon}, {lon} - 360 * signum({lon})), array({lon}))"""
    search_box = make_box(
        "_lon - _east", f"{lat} - {dlat!r}D", "_lon + _east", f"{lat} + {dlat!r}D"
    )
    left_boxes = (
        left.withColumn("_east", max_longitude_delta(lat, radius_m))
        .withColumn("_lon", explode(expr(centres)))
        .select(*left.columns, search_box.alias("_zone"))
    )
    right_boxes = right.withColumn("_spot", point_box(*right_coords))
    level = max(0, min(24, math.floor(math.log2(360 / (2 * dlat)))))
    candidates = spatial_join(
        left_boxes, right_boxes, "_zone", "_spot", level, keys
    ).drop("_zone", "_spot")
    return candidates.filter(
        great_circle_m(*left_coords, *right_coords) <= max_distance_m
    )
