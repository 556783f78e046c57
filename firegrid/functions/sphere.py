"""Distance calculations using a spherical Earth model."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_M = 6378137.0
METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180


def great_circle_m(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> Column:
    """Return the haversine distance in metres."""
    return expr(f"""
        {2 * EARTH_RADIUS_M}D * asin(least(1D, sqrt(
            pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
            + cos(radians({lat_a})) * cos(radians({lat_b}))
                * pow(sin(radians({lon_b} - {lon_a}) / 2), 2))))""")


def to_cartesian(lon: str, lat: str) -> dict[str, Column]:
    """Convert a position to Earth-centred ``x``, ``y`` and ``z`` in metres.

    These coordinates need no special handling at the antimeridian or the poles.
    """
    axis_distance = f"{EARTH_RADIUS_M}D * cos(radians({lat}))"
    return {
        "x": expr(f"{axis_distance} * cos(radians({lon}))"),
        "y": expr(f"{axis_distance} * sin(radians({lon}))"),
        "z": expr(f"{EARTH_RADIUS_M}D * sin(radians({lat}))"),
    }


def chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to its chord length, both in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))


def max_longitude_delta(lat: str, distance_m: float) -> Column:
    """Return the maximum longitude offset within ``distance_m``; 360 if a pole is in range."""
    sine = f"{math.sin(distance_m / EARTH_RADIUS_M)!r}D / cos(radians({lat}))"
    return expr(f"if({sine} BETWEEN 0 AND 1, degrees(asin({sine})), 360D)")
