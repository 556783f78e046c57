"""Conversion between WKB and shape columns.

Spark has no built-in function to decode a double from bytes, so both conversions run as Arrow UDFs.
They are vectorised over each batch: loops run over ring positions, never over rows or points.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, StructField, StructType

from firegrid.functions.values import ColumnOrName

_POINT = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
SHAPE_TYPE = ArrayType(ArrayType(ArrayType(_POINT)))

# Geometry type codes and byte sizes from the OGC well-known binary format.
_POLYGON, _MULTIPOLYGON = 3, 6
_HEADER, _COUNT, _XY = 9, 4, 16


def shape_from_wkb(geometry: ColumnOrName) -> Column:
    """Decode a 2-D WKB Polygon or MultiPolygon in either byte order; null for any other input."""
    return arrow_udf(decode_batch, SHAPE_TYPE)(geometry)


def shape_to_wkb(shape: ColumnOrName, multi: ColumnOrName) -> Column:
    """Encode a shape as little-endian WKB; ``multi`` forces MultiPolygon for a single polygon."""
    return arrow_udf(_encode_wkb, BinaryType())(shape, multi)


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments of these sizes, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten_shapes(shapes: pa.Array) -> list[np.ndarray]:
    """Return polygons per shape, rings per polygon, points per ring, and a (2, n) x/y array."""
    sizes, nested = [], shapes
    for _ in range(3):
        sizes.append(nested.value_lengths().fill_null(0).to_numpy().astype(np.int64))
        nested = nested.flatten()
    return [
        *sizes,
        np.stack([axis.to_numpy(zero_copy_only=False) for axis in nested.flatten()]),
    ]


def _unaligned_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of ``data`` whose element ``i`` is the number at byte offset ``i``."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )


def _read_numbers(
    data: np.ndarray, dtype: str, byte_offsets: np.ndarray, big_endian: np.ndarray
) -> np.ndarray:
    values = _unaligned_view(data, dtype)[byte_offsets]
    return np.where(big_endian, values.byteswap(), values)


def _point_byte_offsets(
    ring_starts: np.ndarray, point_counts: np.ndarray
) -> np.ndarray:
    """Return the byte offset of every point, given each ring's byte offset and point count."""
    cumulative_counts = offsets(point_counts)
    return np.repeat(
        ring_starts + _COUNT - _XY * cumulative_counts[:-1], point_counts
    ) + _XY * np.arange(cumulative_counts[-1])


def _find_rings(
    data: np.ndarray, cursors: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Scan all WKB values in lockstep and return a validity mask and the valid values' rings.

    The ring array has one column per ring, in storage order, and five rows: byte offset, input row
    index, point count, big-endian flag and exterior ring flag.
    """
    is_valid = np.ones(len(cursors), bool)

    def check_bounds(rows, size):
        is_valid[rows] &= cursors[rows] + size <= ends[rows]
        return rows[is_valid[rows]]

    def read_header(rows):
        is_valid[rows] &= data[cursors[rows]] <= 1
        big_endian[rows] = data[cursors[rows]] == 0
        return (
            _read_numbers(
                data, "<u4", cursors[rows] + field_offset, big_endian[rows]
            ).astype(np.int64)
            for field_offset in (1, 5)
        )

    big_endian = np.zeros(len(cursors), bool)
    polygons_left, rings_left = np.zeros((2, len(cursors)), np.int64)
    ring_chunks = [np.zeros((5, 0), np.int64)]

    active_rows = check_bounds(np.arange(len(cursors)), _HEADER)
    type_code, count = read_header(active_rows)
    polygons_left[active_rows] = np.where(type_code == _MULTIPOLYGON, count, 1)
    cursors[active_rows] += np.where(type_code == _MULTIPOLYGON, _HEADER, 0)
    while len(
        active_rows := check_bounds(
            active_rows[polygons_left[active_rows] > 0], _HEADER
        )
    ):
        type_code, rings_left[active_rows] = read_header(active_rows)
        is_valid[active_rows] &= (type_code == _POLYGON) & (rings_left[active_rows] > 0)
        cursors[active_rows] += _HEADER
        polygons_left[active_rows] -= 1
        rows, is_exterior = active_rows, True
        while len(rows := check_bounds(rows[rings_left[rows] > 0], _COUNT)):
            point_counts = _read_numbers(
                data, "<u4", cursors[rows], big_endian[rows]
            ).astype(np.int64)
            ring_chunks.append(
                np.stack(
                    [
                        cursors[rows],
                        rows,
                        point_counts,
                        big_endian[rows],
                        np.full(len(rows), is_exterior),
                    ]
                )
            )
            cursors[rows] += _COUNT + _XY * point_counts
            rings_left[rows] -= 1
            is_exterior = False

    is_valid &= cursors == ends
    rings = np.concatenate(ring_chunks, axis=1)
    rings = rings[:, is_valid[rings[1]]]
    return is_valid, rings[:, np.argsort(rings[0], kind="stable")]


def decode_batch(geometry: pa.Array) -> pa.Array:
    """Decode a batch of WKB values into shapes."""
    geometry = geometry.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = geometry.buffers()
    bounds = np.frombuffer(
        offsets_buffer, np.int64, len(geometry) + 1, 8 * geometry.offset
    )
    data = np.concatenate(
        [np.frombuffer(data_buffer or b"", np.uint8), np.zeros(_XY, np.uint8)]
    )

    is_valid, rings = _find_rings(data, bounds[:-1].copy(), bounds[1:])
    ring_starts, row_indices, point_counts, ring_big_endian, is_exterior = rings
    point_starts = _point_byte_offsets(ring_starts, point_counts)
    big_endian = np.repeat(ring_big_endian == 1, point_counts)
    x, y = (
        _read_numbers(data, "<f8", point_starts + field_offset, big_endian)
        for field_offset in (0, 8)
    )

    exterior_indices = np.flatnonzero(is_exterior)
    polygon_counts = np.bincount(row_indices[exterior_indices], minlength=len(geometry))
    nested = pa.StructArray.from_arrays([pa.array(x), pa.array(y)], ["x", "y"])
    nested = pa.ListArray.from_arrays(offsets(point_counts), nested)
    nested = pa.ListArray.from_arrays(
        np.append(exterior_indices, len(point_counts)), nested
    )
    return pa.ListArray.from_arrays(
        offsets(polygon_counts), nested, mask=pa.array(~is_valid)
    )


def _encode_wkb(shape: pa.Array, multi: pa.Array) -> pa.Array:
    polygon_counts, ring_counts, point_counts, xy = flatten_shapes(shape)
    is_multi = multi.fill_null(False).to_numpy(zero_copy_only=False) | (
        polygon_counts != 1
    )

    def get_child_starts(first_child_starts, counts, ends):
        return (
            np.repeat(first_child_starts - ends[offsets(counts)[:-1]], counts)
            + ends[:-1]
        )

    ring_ends = offsets(_COUNT + _XY * point_counts)
    polygon_ends = offsets(_HEADER + np.diff(ring_ends[offsets(ring_counts)]))
    value_ends = offsets(
        _HEADER * is_multi + np.diff(polygon_ends[offsets(polygon_counts)])
    )
    polygon_starts = get_child_starts(
        value_ends[:-1] + _HEADER * is_multi, polygon_counts, polygon_ends
    )
    ring_starts = get_child_starts(polygon_starts + _HEADER, ring_counts, ring_ends)
    point_starts = _point_byte_offsets(ring_starts, point_counts)

    data = np.zeros(value_ends[-1] + _XY, np.uint8)
    integers = _unaligned_view(data, "<u4")
    doubles = _unaligned_view(data, "<f8")
    for starts, type_code, count in (
        (value_ends[:-1][is_multi], _MULTIPOLYGON, polygon_counts[is_multi]),
        (polygon_starts, _POLYGON, ring_counts),
    ):
        data[starts], integers[starts + 1], integers[starts + 5] = 1, type_code, count
    integers[ring_starts] = point_counts
    doubles[point_starts], doubles[point_starts + 8] = xy

    validity_bitmap = pa.array(polygon_counts > 0).buffers()[1]
    buffers = [validity_bitmap, pa.py_buffer(value_ends), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(shape), buffers).cast(
        pa.binary()
    )
