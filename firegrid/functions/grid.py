"""A hierarchical square grid over longitude and latitude.

At level ``z`` a cell is ``360 / 2**z`` degrees wide and high, and each parent cell has four
children. A cell id packs the level and both indices as ``z * 2**58 + x * 2**29 + y``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    conv,
    flatten,
    floor,
    sequence,
    shiftleft,
    shiftright,
    transform,
    translate,
    when,
)

from firegrid.functions.values import ColumnOrName, as_column

BUILDING_LEVEL = 14
"""Cells of about 5 square kilometres, used to index stored buildings."""
WEATHER_LEVEL = 12
"""Cells about 9 kilometres wide, each covered by a single weather observation."""
OVERVIEW_LEVEL = 10
"""Cells about 35 kilometres wide, used for statewide maps."""

INDEX_BITS = 29
_MAX_INDEX = 2**INDEX_BITS - 1


def cell_size_deg(level: int) -> float:
    """Return the side length of a cell in degrees."""
    return 360 / 2**level


def _cell_index(degrees_from_origin: Column, level: int) -> Column:
    return floor(degrees_from_origin / cell_size_deg(level)).try_cast("int")


def cell_x(lon: ColumnOrName, level: int) -> Column:
    """Return the grid column index for a longitude."""
    return _cell_index(as_column(lon) + 180, level)


def cell_y(lat: ColumnOrName, level: int) -> Column:
    """Return the grid row index for a latitude."""
    return _cell_index(as_column(lat) + 90, level)


def cell_xy(lon: ColumnOrName, lat: ColumnOrName, level: int) -> list[Column]:
    """Return a point's grid indices, aliased as ``cell_x`` and ``cell_y``."""
    return [cell_x(lon, level).alias("cell_x"), cell_y(lat, level).alias("cell_y")]


def pack_cell(x: Column, y: Column, level: int) -> Column:
    """Encode the grid indices and level as a cell id."""
    x, y = (index.cast("bigint").bitwiseAND(_MAX_INDEX) for index in (x, y))
    return shiftleft(x, INDEX_BITS) + y + (level << 2 * INDEX_BITS)


def unpack_cell(cell: ColumnOrName) -> tuple[Column, Column]:
    """Decode a cell id into its x and y indices."""
    cell = as_column(cell)
    return shiftright(cell, INDEX_BITS).bitwiseAND(_MAX_INDEX), cell.bitwiseAND(
        _MAX_INDEX
    )


def point_to_cell(
    lon: ColumnOrName, lat: ColumnOrName, level: int = BUILDING_LEVEL
) -> Column:
    """Return the id of the cell containing a point."""
    return pack_cell(cell_x(lon, level), cell_y(lat, level), level)


def z_order(lon: ColumnOrName, lat: ColumnOrName, level: int = 26) -> Column:
    """Return a point's Z-order (Morton) code; each cell at any level is a contiguous code range.

    Parsing an index's binary digits as base 4 spreads its bits so the two indices can interleave.
    """
    indices = unpack_cell(point_to_cell(lon, lat, level))
    x, y = (conv(F.bin(index), 4, 10).cast("bigint") for index in indices)
    return shiftleft(x, 1).bitwiseOR(y)


def cell_parent(
    cell: ColumnOrName, parent_level: int, level: int = BUILDING_LEVEL
) -> Column:
    """Return the id of the ancestor at ``parent_level`` for a cell at ``level``."""
    x, y = (shiftright(index, level - parent_level) for index in unpack_cell(cell))
    return pack_cell(x, y, parent_level)


def cells_in_range(
    west: Column, south: Column, east: Column, north: Column, level: int
) -> Column:
    """Return the ids of all cells within the given index bounds, inclusive."""
    y_indices = sequence(south, north)
    return flatten(
        transform(
            sequence(west, east),
            lambda x: transform(y_indices, lambda y: pack_cell(x, y, level)),
        )
    )


def cell_disk(
    cell: ColumnOrName, num_rings: Column | int, level: int = BUILDING_LEVEL
) -> Column:
    """Return the ``(2 * num_rings + 1) ** 2`` cell ids within ``num_rings`` steps of a cell."""
    x, y = unpack_cell(cell)
    return cells_in_range(
        x - num_rings, y - num_rings, x + num_rings, y + num_rings, level
    )


def rings_for_margin(margin_deg: float) -> int:
    """Return the number of building-cell rings to load for a map view with the given margin."""
    if margin_deg < 0.2:
        return 10
    return 25 if margin_deg > 0.5 else 15


def cell_to_hex(cell: ColumnOrName) -> Column:
    """Format a cell id as lowercase hexadecimal, as used by map clients."""
    return translate(F.hex(cell), "ABCDEF", "abcdef")


def cell_from_hex(hex_string: ColumnOrName) -> Column:
    """Parse a hexadecimal string into a cell id, returning null for invalid input."""
    hex_string = as_column(hex_string)
    return when(
        hex_string.rlike(r"^\p{XDigit}{1,16}\z"),
        conv(hex_string, 16, 10).try_cast("bigint"),
    )
