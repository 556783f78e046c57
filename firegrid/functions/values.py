"""Parsing and validation of numbers and coordinates from untrusted feeds."""

from __future__ import annotations

import json
import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, when

ColumnOrName = Column | str

DECIMAL_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"


class Region(NamedTuple):
    """A bounding box in degrees, with inclusive bounds."""

    west: float
    south: float
    east: float
    north: float

    def holds(
        self, lat: ColumnOrName = "latitude", lon: ColumnOrName = "longitude"
    ) -> Column:
        """Check whether the region contains the position; supports Parquet predicate pushdown."""
        within_lon = as_column(lon).between(self.west, self.east)
        return within_lon & as_column(lat).between(self.south, self.north)


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal of a SQL type; ``lit`` would make one JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null (Spark orders NaN above infinity)."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal number, or return null; a plain cast would accept ``NaN`` or ``1d``."""
    text = as_column(text)
    return when(
        text.rlike(rf"^ *{DECIMAL_NUMBER} *\z"), finite_or_null(text.try_cast("double"))
    )


def is_valid_position(
    lat: ColumnOrName = "latitude", lon: ColumnOrName = "longitude"
) -> Column:
    """Check that both coordinates are in range, excluding the poles, with SQL null semantics."""
    lat, lon = as_column(lat), as_column(lon)
    return (lat > -90.0) & (lat < 90.0) & lon.between(-180.0, 180.0)


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)
