"""Spatial predicates on valid shapes.

A shape covers its boundary and its interior, defined by the even-odd rule over all its rings, so
holes, multipolygons and winding order need no special handling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from firegrid.functions.shapes import let_binding_sql, ring_edges_sql, shape_edges_sql


def _orientation_sql(edge: str, x: str, y: str) -> str:
    """Build SQL that returns 1, 0 or -1 for a point left of, on or right of the edge's line."""
    return (
        f"signum(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1)"
        f" - ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1))"
    )


def _straddle_sql(edge: str, other: str) -> str:
    """Build SQL that is negative if ``other`` straddles ``edge``'s line, 0 if it ends on it."""
    start, end = (
        _orientation_sql(edge, f"{other}.x{endpoint}", f"{other}.y{endpoint}")
        for endpoint in (1, 2)
    )
    return f"{start} * {end}"


def _extents_overlap_sql(a: str, b: str) -> str:
    return " AND ".join(
        f"least({low}.{axis}1, {low}.{axis}2) <= greatest({high}.{axis}1, {high}.{axis}2)"
        for axis in "xy"
        for low, high in ((a, b), (b, a))
    )


def _ray_cast_sql(edges: str, x: str, y: str) -> str:
    """Build SQL testing whether an eastward ray from the point crosses an odd number of edges."""
    crosses = f"(_e.y1 > {y}) != (_e.y2 > {y}) AND {_orientation_sql('_e', x, y)} = signum(_e.y2 - _e.y1)"
    return f"(size(filter({edges}, _e -> {crosses})) & 1) = 1"


def boxes_overlap(a: str, b: str) -> Column:
    """Check whether two bounding boxes overlap or touch."""
    return expr(
        f"{a}.min_x <= {b}.max_x AND {b}.min_x <= {a}.max_x"
        f" AND {a}.min_y <= {b}.max_y AND {b}.min_y <= {a}.max_y"
    )


def box_contains_point(box: str, x: str, y: str) -> Column:
    """Check whether a point is inside a bounding box or on its boundary."""
    return expr(
        f"{box}.min_x <= {x} AND {x} <= {box}.max_x AND {box}.min_y <= {y} AND {y} <= {box}.max_y"
    )


def contains_point(shape: str, x: str, y: str) -> Column:
    """Check whether a point is strictly inside the shape, excluding its boundary and holes."""
    on_edge = f"""{_orientation_sql("_e", x, y)} = 0
        AND least(_e.x1, _e.x2) <= {x} AND {x} <= greatest(_e.x1, _e.x2)
        AND least(_e.y1, _e.y2) <= {y} AND {y} <= greatest(_e.y1, _e.y2)"""
    inside = f"{_ray_cast_sql('_edges', x, y)} AND NOT exists(_edges, _e -> {on_edge})"
    return expr(let_binding_sql("_edges", shape_edges_sql(shape), inside))


def intersects(a: str, b: str) -> Column:
    """Check whether two shapes intersect: boundaries meet, or a ring of one is inside the other."""
    edges_intersect = f"""{_extents_overlap_sql("_e", "_f")}
        AND {_straddle_sql("_e", "_f")} <= 0 AND {_straddle_sql("_f", "_e")} <= 0"""
    predicate = f"""
        exists(flatten({b}), _ring -> {_ray_cast_sql("_edges_a", "_ring[0].x", "_ring[0].y")})
        OR exists(_edges_a, _e -> exists(_edges_b, _f -> {edges_intersect}))
        OR exists(flatten({a}), _ring -> {_ray_cast_sql("_edges_b", "_ring[0].x", "_ring[0].y")})"""
    return expr(
        let_binding_sql(
            "_edges_a",
            shape_edges_sql(a),
            let_binding_sql("_edges_b", shape_edges_sql(b), predicate),
        )
    )


def is_collinear(shape: str = "shape") -> Column:
    """Check whether all points of the shape lie on one straight line."""
    endpoints = """named_struct('x1', array_min(_points).x, 'y1', array_min(_points).y,
        'x2', array_max(_points).x, 'y2', array_max(_points).y)"""
    collinear = let_binding_sql(
        "_line",
        endpoints,
        f"forall(_points, _p -> {_orientation_sql('_line', '_p.x', '_p.y')} = 0)",
    )
    return expr(let_binding_sql("_points", f"flatten(flatten({shape}))", collinear))


def has_self_crossing(shape: str = "shape") -> Column:
    """Check whether two edges of a ring cross at a point interior to both; touching is excluded."""
    edges_cross = f"""{_extents_overlap_sql("_e", "_f")}
        AND {_straddle_sql("_e", "_f")} < 0 AND {_straddle_sql("_f", "_e")} < 0"""
    later_edges = "slice(_edges, _edge_no + 3, size(_edges))"
    has_crossing = f"size(filter(_edges, (_e, _edge_no) -> exists({later_edges}, _f -> {edges_cross}))) > 0"
    return expr(
        f"exists(flatten({shape}), _ring -> {let_binding_sql('_edges', ring_edges_sql('_ring'), has_crossing)})"
    )
