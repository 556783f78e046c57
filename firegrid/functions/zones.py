"""Fire risk zones: the downwind cone and the circular buffer.

A *cone* is ``struct<x, y, right_x, right_y, left_x, left_y>``, a counter-clockwise triangle with
its apex at the fire. A *disc* is ``struct<x, y, radius>`` and represents a regular 32-gon. Joins
carry these compact structs; full rings are built only for the few buildings near their corners.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    expr,
    isnull,
    lit,
    pmod,
    radians,
    sin,
    struct,
)

from firegrid.functions.measures import planar_distance
from firegrid.functions.predicates import intersects
from firegrid.functions.shapes import Corner, make_box, polygon_sql
from firegrid.functions.sphere import EARTH_RADIUS_M
from firegrid.functions.values import ColumnOrName, as_column

# Spread model: a cone's sides are 500 m in calm air, plus 10% for each mph of wind.
BASE_LENGTH_M = 500.0
GROWTH_PER_MPH = 0.1
HALF_ANGLE_DEG = 30.0

DISC_CORNERS = 32
_DISC_STEP = math.tau / DISC_CORNERS
_DISC_TOLERANCE = 1e-6


class Zone(NamedTuple):
    """A convex region, expressed as spatial predicates on a row's ``shape`` and ``box``.

    ``near`` and ``inside`` are cheap bounding box checks that resolve most rows: a shape that is
    not near is disjoint from the zone, and one that is inside intersects it. ``exact`` handles the
    remaining rows.
    """

    box: Column
    near: Column
    inside: Column
    exact: Column

    def around(self, inner: Zone) -> Zone:
        """Adapt this zone so :attr:`touches` of an enclosed zone can be evaluated after a join."""
        return self._replace(inside=inner.inside)

    @property
    def touches(self) -> Column:
        """Whether the shape intersects the zone; a null shape marks a row known to be inside."""
        return isnull("shape") | (self.near & self.exact)


def cone_length_m(
    wind_mph: ColumnOrName = "wind_speed_mph", base_m: float = BASE_LENGTH_M
) -> Column:
    """Return the cone's side length in metres, treating null wind speed as zero."""
    return base_m * (1.0 + GROWTH_PER_MPH * coalesce(wind_mph, lit(0.0)))


def travel_deg(wind_from_deg: ColumnOrName = "wind_direction_deg") -> Column:
    """Return the downwind bearing in [0, 360); south if the wind direction is null."""
    return F.abs(pmod(coalesce(wind_from_deg, lit(0.0)) + 180.0, lit(360.0)))


def displacement(
    distance_m: Column, bearing_deg: Column, lat: Column
) -> tuple[Column, Column]:
    """Convert a distance and bearing to east and north offsets in degrees near latitude ``lat``."""
    distance_deg = distance_m / EARTH_RADIUS_M * 180.0 / math.pi
    bearing_rad = radians(bearing_deg)
    return distance_deg * sin(bearing_rad) / cos(radians(lat)), distance_deg * cos(
        bearing_rad
    )


def cone_from_bearing(
    length_m: Column,
    bearing_deg: Column,
    lat: ColumnOrName = "latitude",
    lon: ColumnOrName = "longitude",
    half_angle_deg: Column | float = HALF_ANGLE_DEG,
) -> Column:
    """Build a cone with sides of ``length_m`` that opens from a position along a bearing."""
    lat, lon = as_column(lat), as_column(lon)
    fields = [lon.alias("x"), lat.alias("y")]
    for side, offset_deg in (("right", half_angle_deg), ("left", -half_angle_deg)):
        east, north = displacement(length_m, bearing_deg + offset_deg, lat)
        fields += [(lon + east).alias(f"{side}_x"), (lat + north).alias(f"{side}_y")]
    return struct(*fields)


def wind_cone(
    lat: ColumnOrName = "latitude",
    lon: ColumnOrName = "longitude",
    wind_mph: ColumnOrName = "wind_speed_mph",
    wind_from_deg: ColumnOrName = "wind_direction_deg",
    base_m: float = BASE_LENGTH_M,
) -> Column:
    """Build the downwind risk cone for a fire at the given position."""
    return cone_from_bearing(
        cone_length_m(wind_mph, base_m), travel_deg(wind_from_deg), lat, lon
    )


def cone_corners(cone: str = "cone") -> list[Corner]:
    """Return the cone's apex, right corner and left corner."""
    return [
        (f"{cone}.{prefix}x", f"{cone}.{prefix}y") for prefix in ("", "right_", "left_")
    ]


def far_corner_columns(cone: str = "cone") -> list[Column]:
    """Return the ``right_lon``, ``right_lat``, ``left_lon`` and ``left_lat`` columns."""
    return [
        col(f"{cone}.{side}_{axis}").alias(f"{side}_{suffix}")
        for side in ("right", "left")
        for axis, suffix in (("x", "lon"), ("y", "lat"))
    ]


def cone_shape(cone: str = "cone") -> Column:
    """Convert a cone to a shape."""
    return expr(polygon_sql(*cone_corners(cone)))


def cone_ring(cone: str = "cone") -> Column:
    """Return the cone's closed ring as ``[longitude, latitude]`` pairs for map layers."""
    corners = cone_corners(cone)
    return array(*(array(x, y) for x, y in (*corners, corners[0])))


def cone_zone(cone: str = "cone") -> Zone:
    """Build the zone covered by a cone."""
    return polygon_zone(cone_corners(cone))


def polygon_zone(corners: Sequence[Corner]) -> Zone:
    """Build a zone from the counter-clockwise corners of a convex polygon."""
    edges = list(zip(corners, [*corners[1:], corners[0]]))

    def cross_products_sql(x: str, y: str) -> list[str]:
        """Return one cross product per edge: positive on its interior side, 0 on its line."""
        return [
            f"({x2} - {x1}) * ({y} - {y1}) - ({y2} - {y1}) * ({x} - {x1})"
            for (x1, y1), (x2, y2) in edges
        ]

    def contains_sql(point: str) -> str:
        half_plane_checks = [
            f"{cross} >= 0" for cross in cross_products_sql(f"{point}.x", f"{point}.y")
        ]
        has_area = f"{cross_products_sql(*corners[-1])[0]} > 0"
        return " AND ".join([*half_plane_checks, has_area])

    def box_cross_products_sql(bound: str, opposite_bound: str) -> list[str]:
        """Return each edge's max or min cross product over the box corners, as set by ``bound``."""
        return [
            cross_products_sql(
                f"if({y2} > {y1}, box.{opposite_bound}_x, box.{bound}_x)",
                f"if({x2} > {x1}, box.{bound}_y, box.{opposite_bound}_y)",
            )[edge_index]
            for edge_index, ((x1, y1), (x2, y2)) in enumerate(edges)
        ]

    xs, ys = (", ".join(axis) for axis in zip(*corners))
    outside_checks = [f"{cross} < 0" for cross in cross_products_sql("_p.x", "_p.y")]
    return Zone(
        box=make_box(
            f"least({xs})", f"least({ys})", f"greatest({xs})", f"greatest({ys})"
        ),
        near=expr(
            " AND ".join(
                f"{cross} >= 0" for cross in box_cross_products_sql("max", "min")
            )
        ),
        inside=expr(
            " AND ".join(
                f"{cross} > 0" for cross in box_cross_products_sql("min", "max")
            )
        ),
        exact=_intersects_exact(polygon_sql(*corners), contains_sql, outside_checks),
    )


def disc(lon: ColumnOrName, lat: ColumnOrName, radius_deg: Column | float) -> Column:
    """Build a disc with corners ``radius_deg`` from the centre, one of them due east."""
    return struct(
        as_column(lon).alias("x"),
        as_column(lat).alias("y"),
        lit(radius_deg).alias("radius"),
    )


def disc_zone(disc_col: str = "disc") -> Zone:
    """Build the zone covered by a disc."""
    x = f"{disc_col}.x"
    y = f"{disc_col}.y"
    radius = f"{disc_col}.radius"
    step = f"{_DISC_STEP!r}D"
    apothem_ratio = math.cos(_DISC_STEP / 2)

    def projection_sql(point: str, reference: str) -> str:
        """Project ``point`` onto the outward normal of the edge nearest to ``reference``."""
        angle = f"(floor(atan2({reference}.y - {y}, {reference}.x - {x}) / {step}) + 0.5D) * {step}"
        return f"({point}.x - {x}) * cos({angle}) + ({point}.y - {y}) * sin({angle})"

    def contains_sql(point: str) -> str:
        return f"{projection_sql(point, point)} < {radius} * {apothem_ratio - _DISC_TOLERANCE!r}D"

    zone_shape = f"""array(array(transform(array_append(sequence(0, {DISC_CORNERS - 1}), 0), _k ->
        named_struct('x', {x} + {radius} * cos(_k * {step}), 'y', {y} + {radius} * sin(_k * {step}))
    )))"""
    nearest_point = [
        f"greatest(box.min_{axis}, least({disc_col}.{axis}, box.max_{axis}))"
        for axis in "xy"
    ]
    max_offsets = [
        f"greatest({disc_col}.{v} - box.min_{v}, box.max_{v} - {disc_col}.{v})"
        for v in "xy"
    ]
    outside_check = f"{projection_sql('_p', 'shape[0][0][0]')} > {radius} * {apothem_ratio + _DISC_TOLERANCE!r}D"
    return Zone(
        box=make_box(
            *(f"{centre} {sign} {radius}" for sign in "-+" for centre in (x, y))
        ),
        near=planar_distance(x, y, *nearest_point)
        <= col(radius) * (1 + _DISC_TOLERANCE),
        inside=planar_distance("0", "0", *max_offsets)
        < col(radius) * (apothem_ratio - _DISC_TOLERANCE),
        exact=_intersects_exact(zone_shape, contains_sql, [outside_check]),
    )


def _intersects_exact(
    zone_shape: str, contains_sql: Callable[[str], str], outside_checks: Sequence[str]
) -> Column:
    """Build the exact intersection predicate, with the cheapest checks first.

    A shape with a point in the zone intersects it, and one with all points ``_p`` outside the same
    edge does not. Only the remaining shapes are compared edge by edge.
    """
    points = "flatten(flatten(shape))"
    any_inside = f"({contains_sql('shape[0][0][0]')}) OR exists({points}, _p -> {contains_sql('_p')})"
    is_separated = " OR ".join(
        f"forall({points}, _p -> {check})" for check in outside_checks
    )
    return expr(any_inside) | (~expr(is_separated) & intersects(zone_shape, "shape"))
