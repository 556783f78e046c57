"""Deterministic 2D k-means whose result does not depend on input partitioning.

A single run of Lloyd's algorithm can converge to a poor local optimum, and restarts on the full
dataset are too expensive. The points are therefore first aggregated onto a grid of bounded size,
where restarts are cheap, and the best result is refined with Lloyd's algorithm on all points.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    desc,
    explode,
    expr,
    floor,
    get,
    lit,
)

from firegrid.functions.grid import cell_size_deg
from firegrid.functions.values import typed_literal

SUMMARY_CELLS = 4096
SUMMARY_LEVELS = (*range(0, 32, 2), 40, 62)
NUM_INITS = 24


def kmeans_centres(
    points: DataFrame, k: int, tolerance: float, seed: int = 0
) -> np.ndarray:
    """Fit up to ``k`` centres to points with ``x``, ``y`` and an integer ``weight``.

    Centres are sorted by x and y. Each has a non-empty cluster and is within ``tolerance`` of that
    cluster's mean. Every iteration lowers the cost, so the loop runs until these conditions hold.
    """
    summary = _weighted_means(points, _summary_cell(points))
    if not len(summary):
        return summary[:, :2]
    rng = np.random.default_rng(seed)
    runs = (
        _fit_summary(summary[:, :2], summary[:, 2], k, rng) for _ in range(NUM_INITS)
    )
    centres = np.unique(min(runs, key=lambda run: run[0])[1], axis=0)
    seen = set()
    while centres.tobytes() not in seen:
        seen.add(centres.tobytes())
        updated = _weighted_means(
            with_nearest_centre(points, centres), col("centre_no")
        )[:, :2]
        if (
            len(updated) == len(centres)
            and np.hypot(*(updated - centres).T).max() <= tolerance
        ):
            return centres
        if num_empty := len(centres) - len(updated):
            farthest_points = with_nearest_centre(points, updated).orderBy(
                desc("cost"), "x", "y"
            )
            updated = np.vstack(
                [updated, farthest_points.select("x", "y").take(num_empty)]
            )
        centres = np.unique(updated, axis=0)
    raise ArithmeticError(
        f"rounding keeps the centres from settling within {tolerance}"
    )


def with_nearest_centre(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the nearest ``centre``, its index ``centre_no`` and the squared distance ``cost``.

    Indices are 1-based, and ties are broken by the lowest index.
    """
    costs_sql = ", ".join(
        f"(x - {x!r}D) * (x - {x!r}D) + (y - {y!r}D) * (y - {y!r}D)"
        for x, y in centres.tolist()
    )
    centres_literal = typed_literal(centres.tolist(), "array<array<double>>")
    return (
        points.withColumn("_costs", expr(f"CAST(array({costs_sql}) AS array<double>)"))
        .withColumn("cost", array_min("_costs"))
        .withColumn("centre_no", expr("int(array_position(_costs, cost))"))
        .withColumn("centre", get(centres_literal, col("centre_no") - 1))
        .drop("_costs")
    )


def _summary_cell(points: DataFrame) -> Column:
    """Return each point's cell on the finest grid with up to about ``SUMMARY_CELLS`` occupied."""
    cell_sizes = explode(lit([cell_size_deg(level) for level in SUMMARY_LEVELS]))
    (cell_size,) = (
        points.withColumn("side", cell_sizes)
        .groupBy("side")
        .agg(
            expr(
                "approx_count_distinct(xxhash64(floor(x / side), floor(y / side))) AS cells"
            )
        )
        .filter(col("cells") <= SUMMARY_CELLS)
        .agg(F.min("side"))
        .first()
    )
    return array(*(floor(col(axis) / (cell_size or 1.0)) for axis in "xy"))


def _weighted_means(points: DataFrame, group: Column) -> np.ndarray:
    """Collect the weighted mean x, weighted mean y and total weight per group, sorted by group.

    ``group`` must have bounded cardinality. Sums use fixed-point arithmetic because floating-point
    sums depend on row order.
    """
    means = []
    for axis in "xy":
        total = f"double(sum(CAST(bigint({axis} * 1e9) AS DECIMAL(18)) * weight)) / 1e9"
        means.append(
            expr(f"least(max({axis}), greatest(min({axis}), {total} / sum(weight)))")
        )
    rows = sorted(points.groupBy(group).agg(*means, F.sum("weight")).collect())
    return np.array([row[1:] for row in rows], float).reshape(-1, 3)


def _fit_summary(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run k-means once on the weighted summary with k-means++ seeding; return cost and centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return sum(
            np.subtract.outer(points[:, axis], centres[:, axis]) ** 2 for axis in (0, 1)
        )

    centres, sampling_weights = points[:0], weights
    while len(centres) < k and sampling_weights.any():
        centres = np.vstack(
            [centres, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centres).min(axis=1)
    seen = set()
    while centres.tobytes() not in seen:
        seen.add(centres.tobytes())
        membership = (
            squared_distances(centres).argmin(axis=1)
            == np.arange(len(centres))[:, None]
        ) * weights
        cluster_weights = membership.sum(axis=1, keepdims=True)
        if len(points) <= k or not cluster_weights.all():
            break
        centres = membership @ points / cluster_weights
    return float(weights @ squared_distances(centres).min(axis=1)), centres
