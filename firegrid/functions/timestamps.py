"""UTC timestamp functions that are independent of the session time zone."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    lpad,
    overlay,
    pmod,
    rpad,
    timestamp_add,
    timestamp_micros,
    try_add,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

from firegrid.functions.values import ColumnOrName, as_column

MINUTE_S = 60
HOUR_S = 3600
DAY_S = 86400
MICROS_PER_SECOND = 1_000_000

_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"
)


def parse_iso(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp with ``Z`` or a UTC offset; null for any other input."""
    text = as_column(text)
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def format_iso_utc(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS.ffffffZ``."""
    epoch = expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    utc_text = timestamp_add("MICROSECOND", unix_micros(timestamp), epoch).cast(
        "string"
    )
    date = utc_text.substr(1, 10)
    time = utc_text.substr(12, 8)
    fraction = utc_text.substr(21, 6)
    return concat(date, lit("T"), time, lit("."), rpad(fraction, 6, "0"), lit("Z"))


def time_bucket_index(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(timestamp, DAY_S).cast("int"))


def day_angle(timestamp: ColumnOrName) -> Column:
    """Return the UTC time of day in radians, for modelling the daily cycle."""
    return pmod(unix_seconds(timestamp), lit(DAY_S)) * (math.tau / DAY_S)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the milliseconds from ``start`` to ``end``, truncating both to milliseconds first."""
    return unix_millis(end) - unix_millis(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def add_seconds(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    """Add seconds to a timestamp; null on overflow."""
    offset_micros = (lit(seconds) * float(MICROS_PER_SECOND)).try_cast("bigint")
    return timestamp_micros(try_add(unix_micros(timestamp), offset_micros))


def acquisition_time(
    date: ColumnOrName = "acq_date", hhmm: ColumnOrName = "acq_time"
) -> Column:
    """Parse a satellite acquisition date and possibly unpadded ``HHMM`` time; null if invalid."""
    hhmm = as_column(hhmm)
    time_text = overlay(lpad(hhmm, 4, "0"), lit(":"), 3, 0)
    iso_text = concat(date, lit("T"), time_text, lit(":00Z"))
    return when(hhmm.rlike(r"^\d{1,4}\z"), parse_iso(iso_text))
