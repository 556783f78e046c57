"""Intersection over union (IoU) of two shapes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from firegrid.functions.measures import TOLERANCE_DEG
from firegrid.functions.values import ColumnOrName
from firegrid.functions.wkb import offsets, flatten_shapes

_MAX_CELLS_PER_BATCH = 1_000_000


def intersection_over_union(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the intersection area over the union area of two valid shapes; 0 if they have no area.

    The plane is split into vertical slabs at every vertex and edge crossing. No edges cross within
    a slab, so the region between two adjacent edges is a trapezoid entirely inside or outside each
    shape by the even-odd rule. Holes and self-intersecting rings need no special handling.
    """
    return arrow_udf(_batch_iou, "double")(a, b)


def _batch_iou(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array(map(_pair_iou, _edges(a), _edges(b)), pa.float64())


def _edges(shapes: pa.Array) -> Iterator[np.ndarray]:
    """Yield each shape's non-vertical edges as rows x1, y1, x2, y2, oriented west to east."""
    polygon_counts, ring_counts, point_counts, xy = flatten_shapes(shapes)
    edges = np.vstack([xy, np.roll(xy, -1, axis=1)])
    edges = np.where(edges[0] < edges[2], edges, edges[[2, 3, 0, 1]])
    edge_mask = edges[0] < edges[2]
    edge_mask[offsets(point_counts)[1:] - 1] = False
    for start, end in pairwise(
        offsets(point_counts)[offsets(ring_counts)[offsets(polygon_counts)]]
    ):
        yield edges[:, start:end][:, edge_mask[start:end]]


def _pair_iou(a: np.ndarray, b: np.ndarray) -> float:
    if not (a.size and b.size):
        return 0.0
    edges = np.hstack([a, b])
    x1, y1, x2, y2 = edges - np.array([edges[0].min(), edges[1].min()] * 2)[:, None]
    slope = (y2 - y1) / (x2 - x1)
    is_a_edge = np.arange(len(x1)) < a.shape[1]
    chunk_size = max(1, _MAX_CELLS_PER_BATCH // len(x1))

    x_splits = [x1, x2]
    for chunk in (
        np.s_[start : start + chunk_size, None]
        for start in range(0, len(x1), chunk_size)
    ):
        with np.errstate(all="ignore"):
            x = x1 + (y1[chunk] + slope[chunk] * (x1 - x1[chunk]) - y1) / (
                slope - slope[chunk]
            )
        x_splits.append(
            x[(np.maximum(x1, x1[chunk]) < x) & (x < np.minimum(x2, x2[chunk]))]
        )
    x_splits = np.unique(np.concatenate(x_splits))

    intersection = union = 0.0
    for start in range(0, len(x_splits) - 1, chunk_size):
        slab_bounds = x_splits[start : start + chunk_size + 1, None]
        west, east = slab_bounds[:-1], slab_bounds[1:]
        mid_y = y1 + slope * ((west + east) / 2 - x1)
        mid_y[(x1 > west) | (x2 < east)] = np.nan
        y_order = mid_y.argsort(axis=1)
        areas = np.diff(np.take_along_axis(mid_y, y_order, axis=1)) * (east - west)
        in_a, in_b = (
            np.cumsum(mask[y_order], axis=1)[:, :-1] % 2 == 1
            for mask in (is_a_edge, ~is_a_edge)
        )
        intersection = intersection + np.nansum(areas[in_a & in_b])
        union = union + np.nansum(areas[in_a | in_b])
    return (
        intersection / union
        if intersection > TOLERANCE_DEG * np.hypot(x2 - x1, y2 - y1).sum()
        else 0.0
    )
