"""Validity, bounding box, area and centroid of shapes.

Decoding stored shapes already requires an Arrow UDF, so they are validated and measured in the
same pass. This is four times as fast as Spark's higher-order functions, which are interpreted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr, flatten, isnull, size, when

from firegrid.functions.values import ColumnOrName
from firegrid.functions.wkb import SHAPE_TYPE, decode_batch, offsets, flatten_shapes

TOLERANCE_DEG = 2.0**-45
"""Maximum rounding error of a point. An area below this times its perimeter is treated as 0."""

_BBOX_FIELDS = ["min_x", "min_y", "max_x", "max_y"]
MEASURE_TYPES = {
    "shape": SHAPE_TYPE.simpleString(),
    "box": f"struct<{', '.join(f'{field}: double' for field in _BBOX_FIELDS)}>",
    "centroid_lon": "double",
    "centroid_lat": "double",
    "area_deg2": "double",
}
_MEASURES_SCHEMA = (
    f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in MEASURE_TYPES.items())}>"
)


def measure_shape(shape: ColumnOrName) -> Column:
    """Return a struct of the ``MEASURE_TYPES`` fields, which are all null for an invalid shape.

    A shape is valid if it has no empty parts and every ring is closed, finite and has at least four
    points. Exterior rings add their shoelace area and holes subtract theirs, regardless of winding
    order. The centroid is weighted by area, or by edge length if the area is zero.
    """
    return arrow_udf(_compute_measures, _MEASURES_SCHEMA)(shape)


def measure_wkb(geometry: ColumnOrName, otherwise: Column | None = None) -> Column:
    """Like :func:`measure_shape`, but for WKB; null WKB falls back to the ``otherwise`` shape."""
    fallback_cols = [] if otherwise is None else [when(isnull(geometry), otherwise)]
    return arrow_udf(_decode_and_measure, _MEASURES_SCHEMA)(geometry, *fallback_cols)


def ring_count(shape: str = "shape") -> Column:
    """Count a shape's exterior rings and holes."""
    return size(flatten(shape))


def point_count(shape: str = "shape") -> Column:
    """Count a shape's points, including each ring's closing point."""
    return size(flatten(flatten(shape)))


def planar_distance(x_a: str, y_a: str, x_b: str, y_b: str) -> Column:
    """Return the Euclidean distance between two points, in coordinate units."""
    return expr(
        f"sqrt(({x_b} - {x_a}) * ({x_b} - {x_a}) + ({y_b} - {y_a}) * ({y_b} - {y_a}))"
    )


def _decode_and_measure(geometry: pa.Array, *otherwise: pa.Array) -> pa.Array:
    decoded = decode_batch(geometry)
    return _compute_measures(
        pc.coalesce(decoded, *(shape.cast(decoded.type) for shape in otherwise))
    )


def _compute_measures(shapes: pa.Array) -> pa.Array:
    is_valid = _valid_shape_mask(*flatten_shapes(shapes))
    shapes = shapes.filter(is_valid)
    polygon_counts, ring_counts, point_counts, xy = flatten_shapes(shapes)
    shape_starts = offsets(point_counts)[
        offsets(ring_counts)[offsets(polygon_counts)[:-1]]
    ]
    bounds = [
        *np.minimum.reduceat(xy, shape_starts, axis=1),
        *np.maximum.reduceat(xy, shape_starts, axis=1),
    ]
    with np.errstate(all="ignore"):
        centroid, area = _centroids(polygon_counts, ring_counts, point_counts, xy)
    columns = [
        shapes,
        pa.StructArray.from_arrays(bounds, _BBOX_FIELDS),
        *centroid,
        area,
    ]
    indices = pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
    return pa.StructArray.from_arrays(
        [pc.take(column, indices) for column in columns], list(MEASURE_TYPES)
    )


def _valid_shape_mask(
    polygon_counts: np.ndarray,
    ring_counts: np.ndarray,
    point_counts: np.ndarray,
    xy: np.ndarray,
) -> np.ndarray:
    def validate_groups(is_valid: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return (sizes > 0) & (np.diff(offsets(is_valid)[offsets(sizes)]) == sizes)

    is_valid = validate_groups(np.isfinite(xy).all(axis=0), point_counts) & (
        point_counts >= 4
    )
    first = offsets(point_counts)[:-1][is_valid]
    last = offsets(point_counts)[1:][is_valid] - 1
    is_valid[is_valid] = (xy[:, first] == xy[:, last]).all(axis=0)
    return validate_groups(validate_groups(is_valid, ring_counts), polygon_counts)


def _centroids(
    polygon_counts: np.ndarray,
    ring_counts: np.ndarray,
    point_counts: np.ndarray,
    xy: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each shape's centroid and area.

    Sums are relative to the shape's first point to avoid precision loss on small footprints.
    """
    ring_start = offsets(point_counts)
    first_ring = offsets(ring_counts)[offsets(polygon_counts)]
    origin = xy[:, ring_start[first_ring[:-1]]]
    edge_start = xy - np.repeat(origin, np.diff(ring_start[first_ring]), axis=1)
    edge_end = np.roll(edge_start, -1, axis=1)
    closing_indices = ring_start[1:] - 1
    edge_end[:, closing_indices] = edge_start[:, closing_indices]

    def sum_ring_moments(weight: np.ndarray, coords: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            np.vstack([weight, weight * coords]), ring_start[:-1], axis=1
        )

    area_moments = sum_ring_moments(
        (edge_start[0] * edge_end[1] - edge_end[0] * edge_start[1]) / 2,
        (edge_start + edge_end) / 3,
    )
    length_moments = sum_ring_moments(
        np.hypot(*(edge_end - edge_start)), (edge_start + edge_end) / 2
    )
    area_moments *= -np.sign(area_moments[0]) * (
        np.abs(area_moments[0]) > TOLERANCE_DEG * length_moments[0]
    )
    area_moments[:, offsets(ring_counts)[:-1]] *= -1
    area, length = (
        np.add.reduceat(sums, first_ring[:-1], axis=1)
        for sums in (area_moments, length_moments)
    )
    area *= np.abs(area[0]) > TOLERANCE_DEG * length[0]
    weight, *moment = np.where(area[0] != 0, area, length)
    return origin + moment / np.where(weight != 0, weight, 1), area[0] + 0.0
