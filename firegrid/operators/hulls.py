"""Convex hulls of arbitrarily large groups of points."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from firegrid.functions.shapes import points_to_wkt_sql
from firegrid.functions.wkb import SHAPE_TYPE, offsets

POINTS_PER_PART = 2000
PARTS_PER_MERGE = 16


def convex_hulls(
    points: DataFrame, key: str, size_col: str, per_part: int = POINTS_PER_PART
) -> DataFrame:
    """Compute the convex hull of each group's ``x`` and ``y`` coordinates.

    Returns ``key``, ``size_col`` and ``corners``, the vertices in counter-clockwise order.
    ``size_col`` holds each group's point count. Large groups are hash-partitioned into parts of
    about ``per_part`` points, whose hulls are merged in rounds, ``PARTS_PER_MERGE`` at a time.
    Collinear points yield two vertices, and a single distinct point yields one.
    """
    hull_udf = arrow_udf(_compute_hulls, SHAPE_TYPE.elementType.elementType)
    part_id = pmod(xxhash64("x", "y"), ceil(col(size_col) / per_part))
    points_agg = collect_set(struct("x", "y"))
    num_parts = -(-(points.agg(F.max(size_col)).first()[0] or 1) // per_part)
    while True:
        points = points.groupBy(key, size_col, part_id.alias("part")).agg(
            points_agg.alias("corners")
        )
        points = points.withColumn("corners", hull_udf(sort_array("corners")))
        if num_parts == 1:
            return points.drop("part")
        num_parts = -(-num_parts // PARTS_PER_MERGE)
        part_id = expr(f"part DIV {PARTS_PER_MERGE}")
        points_agg = flatten(collect_list("corners"))


def hull_shape(corners: str = "corners") -> Column:
    """Convert a hull to a shape; spatial predicates treat a zero-area ring as a line or point."""
    closing_points = f"array_repeat({corners}[0], greatest(1, 4 - size({corners})))"
    return expr(f"array(array(concat({corners}, {closing_points})))")


def hull_wkt(corners: str = "corners") -> Column:
    """Format a hull as a WKT POLYGON, or as a LINESTRING or POINT if it has no area."""
    ring = points_to_wkt_sql(f"array_append({corners}, {corners}[0])")
    return expr(f"""
        CASE size({corners})
            WHEN 1 THEN concat('POINT ', {points_to_wkt_sql(corners)})
            WHEN 2 THEN concat('LINESTRING ', {points_to_wkt_sql(corners)})
            ELSE concat('POLYGON (', {ring}, ')')
        END""")


def _compute_hulls(groups: pa.Array) -> pa.Array:
    """Compute the hull of each list of distinct, sorted points with a vectorised monotone chain."""
    points = groups.flatten()
    sizes = groups.value_lengths().to_numpy()
    xy = np.array([points.field(axis).to_numpy() for axis in "xy"])
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    indices = np.arange(len(points))
    chains = [
        _monotone_chain(xy, group_ids, indices),
        _monotone_chain(xy, group_ids, indices[::-1]),
    ]
    corners = np.concatenate([*chains, indices[sizes[group_ids] == 1]])
    corners = corners[np.argsort(group_ids[corners], kind="stable")]
    counts = np.bincount(group_ids[corners], minlength=len(sizes))
    return pa.ListArray.from_arrays(offsets(counts), points.take(corners), groups.type)


def _monotone_chain(
    xy: np.ndarray, group_ids: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Remove points until only left turns remain, then drop the last point of each group."""
    while True:
        a, b, c = indices[:-2], indices[1:-1], indices[2:]
        (ab_x, ab_y), (ac_x, ac_y) = xy[:, b] - xy[:, a], xy[:, c] - xy[:, a]
        non_convex = np.flatnonzero(
            (group_ids[a] == group_ids[c]) & ~(ab_x * ac_y > ab_y * ac_x)
        )
        if not len(non_convex):
            return indices[:-1][group_ids[indices[:-1]] == group_ids[indices[1:]]]
        indices = np.delete(indices, non_convex + 1)
