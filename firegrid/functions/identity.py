"""Deterministic ids for satellite detections, which have no id in the source feed."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    lit,
    sha1,
    translate,
    unhex,
    when,
)

from firegrid.functions.values import ColumnOrName, as_column


def format_four_decimals(value: ColumnOrName) -> Column:
    """Format the exact binary value to four decimals, rounding half to even like C's ``%.4f``.

    ``format_string`` rounds the shortest decimal representation instead, so it differs on many
    five-decimal coordinates. ``format_number`` is exact except for 0.00005, which it treats as a
    tie even though the double is slightly larger.
    """
    value = as_column(value)
    value = when(F.abs(value) == 0.00005, value * 2).otherwise(value)
    return call_function("format_number", value, lit("0.0000"))


def uuid5(name: ColumnOrName, namespace: uuid.UUID = uuid.NAMESPACE_DNS) -> Column:
    """Return the RFC 4122 version 5 (name-based, SHA-1) UUID in lowercase."""
    digest = sha1(concat(unhex(lit(namespace.hex)), as_column(name).cast("binary")))
    variant = translate(digest.substr(17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    return concat(
        *(digest.substr(1, 8), lit("-")),
        *(digest.substr(9, 4), lit("-5")),
        *(digest.substr(14, 3), lit("-")),
        *(variant, digest.substr(18, 3), lit("-")),
        digest.substr(21, 12),
    )


def detection_dedup_key(
    lat: ColumnOrName = "latitude",
    lon: ColumnOrName = "longitude",
    date: ColumnOrName = "acq_date",
    time: ColumnOrName = "acq_time",
) -> Column:
    """Build a detection's deduplication key from its rounded coordinates and raw date and time."""
    return concat_ws(
        "_", format_four_decimals(lat), format_four_decimals(lon), date, time
    )
