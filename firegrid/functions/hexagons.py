"""H3 cell ids, for map clients that render hexagons from their ids.

A point is projected onto the nearest icosahedron face and snapped to that face's lattice. Each
resolution has seven times as many cells as the previous one, so repeatedly dividing the lattice
point yields one digit per resolution and finally the base cell. The equivalent column expression
is too large for Spark's code generator, so this runs as a vectorized Arrow UDF.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from firegrid.functions import icosahedron
from firegrid.functions.icosahedron import ROTATION_120_DEG
from firegrid.functions.values import ColumnOrName, as_column

FINEST_RESOLUTION = 15

# H3 id layout: the digit for each direction, counter-clockwise, and the bit offsets of the fields.
_DIGITS = np.array([4, 6, 2, 3, 1, 5])
_CELL_MODE = 1 << 59
_RESOLUTION_BIT = 52
_BASE_CELL_BIT = 45

# Lattice scale and rotation when refining to an even or an odd resolution, respectively.
_RESOLUTION_MULTIPLIERS = (3 + ROTATION_120_DEG, 2 - ROTATION_120_DEG)


def point_to_hexagon(
    lon: ColumnOrName,
    lat: ColumnOrName,
    resolution: int,
    offset: ColumnOrName | None = None,
) -> Column:
    """Return a point's H3 cell id, optionally shifted by an offset from :func:`disk_offsets`."""
    offset_cols = [] if offset is None else [as_column(offset)[axis] for axis in "ij"]
    return arrow_udf(
        lambda *columns: _compute_cell_ids(resolution, *columns), "bigint"
    )(lon, lat, *offset_cols)


def disk_offsets(num_rings: int) -> Column:
    """Return the offsets of all cells within ``num_rings`` steps, including the origin cell.

    H3 has twelve pentagon cells, all in the ocean. One neighbour offset from a pentagon maps to no
    cell, and a disk that contains a pentagon is inexact beyond the first ring.
    """
    return expr(
        f"""flatten(transform(sequence({-num_rings}, {num_rings}), _i -> transform(
        sequence(greatest(_i, 0) - {num_rings}, least(_i, 0) + {num_rings}),
        _j -> named_struct('i', _i, 'j', _j))))"""
    )


def hexagon_parent(hexagon: ColumnOrName, resolution: int) -> Column:
    """Return the id of the cell's ancestor at a coarser resolution."""
    masked_id = as_column(hexagon).bitwiseAND(~(FINEST_RESOLUTION << _RESOLUTION_BIT))
    return masked_id.bitwiseOR(_cell_id_template(resolution))


def _cell_id_template(resolution: int) -> int:
    return (
        _CELL_MODE
        | resolution << _RESOLUTION_BIT
        | 8 ** (FINEST_RESOLUTION - resolution) - 1
    )


def _compute_cell_ids(resolution: int, *columns: pa.Array) -> pa.Array:
    lon, lat, *offset = (column.to_numpy(zero_copy_only=False) for column in columns)
    null_mask = ~np.isfinite(lon + lat)
    vectors = icosahedron.unit_vectors(*np.radians(np.where(null_mask, 0, [lat, lon])))
    scale = math.prod(
        _RESOLUTION_MULTIPLIERS[level % 2] for level in range(1, resolution + 1)
    )
    face, coords = icosahedron.project_to_face(vectors)
    if offset:
        coords = (
            icosahedron.snap_to_lattice(coords * scale)
            + offset[0]
            + offset[1] * ROTATION_120_DEG
        ) / scale
        null_mask |= (icosahedron.barycentric_weights(coords) < -1e-12).sum(axis=-1) > 1
        face, coords = icosahedron.project_to_face(
            icosahedron.project_to_sphere(face, coords)
        )

    point = icosahedron.snap_to_lattice(coords * scale)
    directions = {}
    for level in range(resolution, 0, -1):
        parent = icosahedron.snap_to_lattice(point / _RESOLUTION_MULTIPLIERS[level % 2])
        point, directions[level] = parent, icosahedron.direction_index(
            point - parent * _RESOLUTION_MULTIPLIERS[level % 2]
        )

    leading_direction = np.zeros(len(point), int)
    for direction in directions.values():
        leading_direction = np.where(direction < 0, leading_direction, direction)
    base_cell_id, rotation = icosahedron.base_cell(face, point, leading_direction)
    cell_ids = _cell_id_template(resolution) | base_cell_id << _BASE_CELL_BIT
    for level, direction in directions.items():
        digit = np.where(direction < 0, 0, _DIGITS[(direction + rotation) % 6])
        cell_ids |= digit << 3 * (FINEST_RESOLUTION - level)
    return pa.array(cell_ids, mask=null_mask)
