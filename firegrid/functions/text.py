"""String functions for cleaning and classifying names, facility types and event ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    substr,
    transform,
    upper,
    when,
)

from firegrid.functions.values import ColumnOrName, as_column, is_true

UNKNOWN = "Unknown"

# Keywords that map a facility type to a category; the first matching category takes precedence.
CATEGORY_TERMS = {
    "Medical": [
        "hospital",
        "clinic",
        "doctors",
        "pharmacy",
        "ambulance station",
        "nursing home",
        "dentist",
        "veterinary",
    ],
    "Education": [
        "school",
        "college",
        "university",
        "kindergarten",
        "day care",
        "childcare",
    ],
    "Emergency": ["fire station", "police", "emergency response"],
}
OTHER_CATEGORY = "Civic/Other"

# LIKE patterns for simulation and load test ids. Note that the underscores match any character.
SIMULATED_ID_PATTERNS = ("sim_%", "stress_test_%")

GROUND_SENSOR_PREFIX = "sensor_"

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def category(building_type: ColumnOrName = "building_type") -> Column:
    """Map a free-text type to a facility category, ignoring matches preceded by a letter."""
    building_type = as_column(building_type)
    matches = [
        when(building_type.rlike(rf"(?iu)(?<!\p{{L}})(?:{'|'.join(terms)})"), name)
        for name, terms in CATEGORY_TERMS.items()
    ]
    return coalesce(*matches, lit(OTHER_CATEGORY))


def contains_ignoring_case(text: ColumnOrName, term: str) -> Column:
    """Check whether ``text`` contains ``term`` as a literal substring, ignoring case."""
    escaped_term = "".join(rf"\x{{{ord(char):x}}}" for char in term)
    return as_column(text).rlike(f"(?iu){escaped_term}")


def title_case(text: ColumnOrName) -> Column:
    """Capitalise every run of cased letters; ``initcap`` only capitalises after spaces."""
    tokens = regexp_extract_all(text, lit(f"[{_CASED}]+|[^{_CASED}]+"), 0)
    capitalised = transform(
        tokens,
        lambda token: concat(upper(token.substr(1, 1)), lower(substr(token, lit(2)))),
    )
    return array_join(capitalised, "")


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(_WHITE_SPACE))


def remove_suffix(text: ColumnOrName, suffix: str) -> Column:
    """Remove one trailing occurrence of ``suffix``, if present."""
    text = as_column(text)
    return when(
        text.endswith(suffix), left(text, length(text) - len(suffix))
    ).otherwise(text)


def fill_unknown(text: ColumnOrName) -> Column:
    """Replace null with ``Unknown``."""
    return coalesce(text, lit(UNKNOWN))


def is_known_label(text: ColumnOrName) -> Column:
    """Check that a name or type is not null, empty or ``Unknown``."""
    return is_true(~as_column(text).isin("", UNKNOWN))


def is_simulated(event_id: ColumnOrName = "event_id") -> Column:
    """Check whether the event comes from a simulation or load test; null for a null id."""
    is_simulation, is_load_test = (
        as_column(event_id).like(pattern) for pattern in SIMULATED_ID_PATTERNS
    )
    return is_simulation | is_load_test


def get_event_source(event_id: ColumnOrName = "event_id") -> Column:
    """Return the event's source, ``sim`` or ``live``."""
    return when(is_simulated(event_id), "sim").otherwise("live")


def matches_source(source: str, event_id: ColumnOrName = "event_id") -> Column:
    """Build a filter for source ``sim`` or ``live``; any other value matches all events."""
    if source == "sim":
        return is_simulated(event_id)
    return ~is_simulated(event_id) if source == "live" else lit(True)


def is_ground_sensor(sensor_id: ColumnOrName = "sensor_id") -> Column:
    """Check whether the producer is a ground sensor rather than a satellite or a test."""
    return as_column(sensor_id).startswith(GROUND_SENSOR_PREFIX)
