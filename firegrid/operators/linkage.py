"""Single-linkage clustering of points in space and time, without enumerating all close pairs.

Points are grouped into *cells* small enough that all points in a cell are linked (Gan and Tao,
"DBSCAN Revisited", 2015). Each pair of neighbouring cells is then checked for a link:

* The pair is pruned if its bounds are too far apart, and accepted if its first points are linked.
* Otherwise, the points of small cells are compared pairwise.
* Dense cells are halved along every axis, and the checks are repeated on the resulting *blocks*.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, min_by, struct

from firegrid.functions.sphere import to_cartesian, chord_m
from firegrid.operators.frames import union_all
from firegrid.operators.graphs import connected_components
from firegrid.operators.hot_keys import with_key_values
from firegrid.sources.storage import materialize

MAX_COMPARISONS = 4096
"""Maximum pairwise point comparisons between two blocks; larger pairs are subdivided."""

_AXES = ("x", "y", "z", "t")


def linked_clusters(
    points: DataFrame,
    max_distance_m: float,
    max_gap_s: float,
    max_comparisons: int = MAX_COMPARISONS,
) -> DataFrame:
    """Add ``cluster`` to points with a unique ``id``, ``longitude``, ``latitude`` and ``moment``.

    Two points are linked when at most ``max_distance_m`` metres and ``max_gap_s`` seconds apart.
    Clusters are the connected components of these links, each identified by one member's id.
    """
    grid = _SpaceTimeGrid(chord_m(max_distance_m), float(max_gap_s))
    cartesian_points = points.withColumns(
        {**to_cartesian("longitude", "latitude"), "t": col("moment").cast("double")}
    )
    cells = materialize(grid.blocks(cartesian_points, 0), "cells")
    edges = grid.links(cartesian_points, cells, max_comparisons)
    clusters = (
        cells.selectExpr("block.key", "block.first.id AS node")
        .join(connected_components(edges), "node", "left")
        .select("key", coalesce("component", "node").alias("cluster"))
    )
    keyed_points = cartesian_points.select(
        *points.columns, grid.block_key(0).alias("key")
    )
    return with_key_values(keyed_points, "key", "id", clusters).drop("key")


class _SpaceTimeGrid:
    """Grid over Cartesian space (metres) and time (seconds), sized by the link thresholds."""

    def __init__(self, max_distance_m: float, max_gap_s: float):
        self.reach = {
            "x": max_distance_m,
            "y": max_distance_m,
            "z": max_distance_m,
            "t": max_gap_s,
        }
        self.side = {axis: 0.999 * max_distance_m / math.sqrt(3) for axis in "xyz"} | {
            "t": max_gap_s
        }

    def block_key(self, depth: int) -> Column:
        """Return the key of a point's block after ``depth`` subdivisions of its cell."""
        indices = (
            f"floor({axis} / {self.side[axis]!r}D * {2**depth}D)" for axis in _AXES
        )
        return expr(f"array({', '.join(indices)})")

    def blocks(self, points: DataFrame, depth: int) -> DataFrame:
        """Return one ``block`` struct per non-empty block: key, size, first point and bounds."""
        bounds = [
            f"{agg}({axis}) AS {agg}_{axis}" for axis in _AXES for agg in ("min", "max")
        ]
        first_fields = (min_by(name, "id").alias(name) for name in ("id", *_AXES))
        first_point = struct(*first_fields).alias("first")
        return (
            points.groupBy(self.block_key(depth).alias("key"))
            .agg(count("*").alias("size"), first_point, *map(expr, bounds))
            .select(struct("*").alias("block"))
        )

    def links(
        self, points: DataFrame, cells: DataFrame, max_comparisons: int
    ) -> DataFrame:
        """Return edges between linked cells, identifying each cell by its first point's id."""
        first_points_linked = self._in_reach("a.first.{0} - b.first.{0}")
        bounds_in_range = self._in_reach(
            "greatest(0D, a.min_{0} - b.max_{0}, b.min_{0} - a.max_{0})"
        )
        is_small = expr(f"double(a.size) * b.size <= {max_comparisons}")
        edge_dfs, pairs = [], self._neighbours(cells)
        for depth in itertools.count():
            pairs = materialize(pairs.filter(bounds_in_range), "blocks")
            unresolved = pairs.filter(~first_points_linked)
            edge_dfs.append(pairs.filter(first_points_linked).select("src", "dst"))
            edge_dfs.append(
                self._compare_members(unresolved.filter(is_small), points, depth)
            )
            dense_pairs = unresolved.filter(~is_small)
            if dense_pairs.isEmpty():
                return union_all(edge_dfs).distinct()
            edge_dfs = [materialize(union_all(edge_dfs).distinct(), "links")]
            pairs = self._halve(
                dense_pairs.join(edge_dfs[0], ["src", "dst"], "left_anti"),
                points,
                depth,
            )

    def _in_reach(self, delta_sql: str) -> Column:
        """Check per-axis differences, given as a SQL template, against the link thresholds."""
        squared_distance = " + ".join(
            f"({delta_sql.format(axis)}) * ({delta_sql.format(axis)})" for axis in "xyz"
        )
        within_distance = f"{squared_distance} <= {self.reach['x'] ** 2!r}D"
        return expr(
            f"{within_distance} AND abs({delta_sql.format('t')}) <= {self.reach['t']!r}D"
        )

    def _neighbours(self, cells: DataFrame) -> DataFrame:
        """Find nearby cell pairs by self-joining on buckets that hold a bounded number of cells."""
        left = cells.selectExpr("block AS a", "block.first.id AS src")
        right = cells.selectExpr("block AS b", "block.first.id AS dst")
        for axis in _AXES:
            radius = self.reach[axis] * 1.001
            cell_size = self.side[axis]
            bucket_sql = f"floor(({{}}) / {2 * (radius + cell_size)!r}D)".format
            lower = f"a.min_{axis} - {radius + cell_size!r}D"
            upper = f"a.max_{axis} + {radius!r}D"
            left = left.selectExpr(
                "*",
                f"explode(sequence({bucket_sql(lower)}, {bucket_sql(upper)})) AS {axis}",
            )
            right = right.selectExpr("*", f"{bucket_sql(f'b.min_{axis}')} AS {axis}")
        return left.join(right, list(_AXES)).filter("src < dst").drop(*_AXES)

    def _compare_members(
        self, pairs: DataFrame, points: DataFrame, depth: int
    ) -> DataFrame:
        members = points.select(self.block_key(depth), struct(*_AXES))
        return (
            pairs.selectExpr("src", "dst", "a.key AS a_key", "b.key AS b_key", "b")
            .join(members.toDF("a_key", "p"), "a_key")
            .filter(
                self._in_reach("greatest(0D, p.{0} - b.max_{0}, b.min_{0} - p.{0})")
            )
            .join(members.toDF("b_key", "q"), "b_key")
            .filter(self._in_reach("p.{0} - q.{0}"))
            .select("src", "dst")
        )

    def _halve(self, pairs: DataFrame, points: DataFrame, depth: int) -> DataFrame:
        child_blocks = self.blocks(points, depth + 1).selectExpr(
            "transform(block.key, _index -> shiftright(_index, 1))", "block"
        )
        return (
            pairs.selectExpr("src", "dst", "a.key AS a_key", "b.key AS b_key")
            .join(child_blocks.toDF("a_key", "a"), "a_key")
            .join(child_blocks.toDF("b_key", "b"), "b_key")
            .select("src", "dst", "a", "b")
        )
