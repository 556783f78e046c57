"""Brute-force reference geometry with exact predicates, for testing the distributed operators."""

from __future__ import annotations

import math
import random
from fractions import Fraction
from itertools import pairwise

from tests.support.rows import Point, Shape, ring, square

EARTH_RADIUS_M = 6378137


def edges(shape: Shape) -> list[tuple[Point, Point]]:
    """Return the edges of every ring in the shape."""
    return [
        edge for polygon in shape for vertices in polygon for edge in pairwise(vertices)
    ]


def turn(a: Point, b: Point, c: Point) -> Fraction | float:
    """Return the orientation: positive if ``c`` is left of ``a`` -> ``b``, 0 if collinear."""

    def cross(ax, ay, bx, by, cx, cy):
        return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)

    estimate = cross(*a, *b, *c)
    return estimate if abs(estimate) > 1e-10 else cross(*map(Fraction, (*a, *b, *c)))


def on_boundary(shape: Shape, point: Point) -> bool:
    """Return whether the point lies on an edge of the shape."""
    return any(
        min(a, b) <= point <= max(a, b) and not turn(a, b, point)
        for a, b in edges(shape)
    )


def covers(shape: Shape, point: Point) -> bool:
    """Return whether the point is on the boundary or inside, using southward ray casting."""
    spanning = (
        sorted(edge) for edge in edges(shape) if min(edge)[0] <= point[0] < max(edge)[0]
    )
    return (
        on_boundary(shape, point)
        or sum(turn(*edge, point) > 0 for edge in spanning) % 2 == 1
    )


def intersect(left: Shape, right: Shape) -> bool:
    """Return whether either shape covers a vertex of the other, or their edges cross."""
    return (
        any(covers(left, vertex) for vertex, _ in edges(right))
        or any(covers(right, vertex) for vertex, _ in edges(left))
        or any(
            turn(a, b, c) * turn(a, b, d) < 0 and turn(c, d, a) * turn(c, d, b) < 0
            for a, b in edges(left)
            for c, d in edges(right)
        )
    )


def step(origin: Point, distance_m: float, bearing_deg: float) -> Point:
    """Convert a short distance and bearing from ``origin`` to a (lon, lat) offset in degrees."""
    degrees = math.degrees(distance_m / EARTH_RADIUS_M)
    bearing = math.radians(bearing_deg)
    delta_lon = degrees * math.sin(bearing) / math.cos(math.radians(origin[1]))
    return delta_lon, degrees * math.cos(bearing)


def moved(point: Point, offset: Point) -> Point:
    """Translate ``point`` by ``offset``."""
    return point[0] + offset[0], point[1] + offset[1]


def cone(apex: Point, mph: float, from_deg: float) -> Shape:
    """Build the wind cone for a fire at ``apex``."""
    vertices = [
        moved(apex, step(apex, 500 + 50 * mph, from_deg + angle))
        for angle in (210, 150)
    ]
    return [[[apex, *vertices, apex]]]


def great_circle_distance_m(a: Point, b: Point) -> float:
    """Compute the great-circle distance in metres from the chord length."""

    def to_unit_vector(lon: float, lat: float) -> tuple[float, ...]:
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    chord = math.dist(*(to_unit_vector(*map(math.radians, point)) for point in (a, b)))
    return 2 * EARTH_RADIUS_M * math.asin(min(1, chord / 2))


def components(nodes, graph_edges) -> set[frozenset]:
    """Return the connected components of an undirected graph."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in graph_edges:
        if component_by_node[a] is not component_by_node[b]:
            smaller, larger = sorted(
                (component_by_node[a], component_by_node[b]), key=len
            )
            larger |= smaller
            component_by_node |= dict.fromkeys(smaller, larger)
    return set(map(frozenset, component_by_node.values()))


def random_shapes(count: int, reach: int, seed: int = 0) -> list[Shape]:
    """Generate squares, squares with holes, multipolygons and possibly self-intersecting rings.

    The grid is coarse enough that many of the shapes touch.
    """
    rng, shapes = random.Random(seed), []
    for _ in range(count):
        x, y = rng.randint(-reach, reach), rng.randint(-reach, reach)
        vertices = [
            (x + rng.randint(0, 6), y + rng.randint(0, 6))
            for _ in range(rng.randint(3, 6))
        ]
        candidates = [
            [[square(x, y, rng.randint(1, 4))]],
            [[square(x, y, 9), square(x + 1, y + 1, 7)[::-1]]],
            [[square(x, y, 1)], [square(x + 5, y + 3, 2)]],
            [[ring(*vertices)]],
        ]
        shapes.append(rng.choice(candidates))
    return shapes
