"""Geometry column expressions and WKT/GeoJSON conversions.

A *shape* is ``array<array<array<struct<x, y>>>>``: polygons, their rings (exterior ring first),
and each ring's points (including the closing point). A *box* is a bounding box,
``struct<min_x, min_y, max_x, max_y>``. ``x`` is longitude and ``y`` is latitude; all geometry is
planar, in degrees.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from firegrid.functions.values import DECIMAL_NUMBER

Corner = tuple[str, str]
"""SQL expressions for the ``x`` and ``y`` coordinates of a vertex."""


def shape_from_wkt(wkt: str) -> Column:
    """The shape in a POLYGON or MULTIPOLYGON text; any other text gives an unreadable shape."""
    polygon = rf"regexp_extract({wkt}, r'(?is)^\s*POLYGON\s*\(\s*\((.*)\)\s*\)\s*\z')"
    multipolygon = rf"regexp_extract({wkt}, r'(?is)^\s*MULTIPOLYGON\s*\(\s*\(\s*\((.*)\)\s*\)\s*\)\s*\z')"
    return expr(rf"""
        transform(
            if({wkt} RLIKE r'(?i)^\s*POLYGON',
               array({polygon}),
               split({multipolygon}, r'\)\s*\)\s*,\s*\(\s*\(')),
            _polygon -> transform(split(_polygon, r'\)\s*,\s*\('),
                _ring -> transform(
                    transform(split(_ring, ','), _point -> if(
                        _point RLIKE r'^\s*{DECIMAL_NUMBER}\s+{DECIMAL_NUMBER}\s*\z',
                        regexp_extract_all(_point, r'\S+', 0),
                        NULL)),
                    _xy -> named_struct('x', double(_xy[0]), 'y', double(_xy[1])))))""")


def shape_from_geojson(geometry_type: str, coordinates: str) -> Column:
    """Build a shape from a GeoJSON geometry's ``type`` and its ``coordinates`` variant."""
    return expr(
        f"""
        transform(
            from_json(
                CASE {geometry_type}
                    WHEN 'Polygon' THEN concat('[', to_json({coordinates}), ']')
                    WHEN 'MultiPolygon' THEN to_json({coordinates})
                END,
                'array<array<array<array<double>>>>'),
            _polygon -> transform(_polygon, _ring -> transform(_ring,
                _xy -> if(size(_xy) = 2, named_struct('x', _xy[0], 'y', _xy[1]), NULL))))"""
    )


def points_to_wkt_sql(points: str) -> str:
    """Return SQL that formats an array of points as a parenthesised WKT coordinate list."""
    return f"concat('(', array_join(transform({points}, _p -> concat(_p.x, ' ', _p.y)), ', '), ')')"


def shape_to_wkt(shape: str = "shape", multi: str = "false") -> Column:
    """WKT that reads back exactly; one polygon becomes a MULTIPOLYGON only where ``multi``."""
    rings = (
        f"array_join(transform(_polygon, _ring -> {points_to_wkt_sql('_ring')}), ', ')"
    )
    polygons = (
        f"array_join(transform({shape}, _polygon -> concat('(', {rings}, ')')), ', ')"
    )
    is_multi = f"{multi} OR size({shape}) > 1"
    return expr(
        f"concat(if({is_multi}, 'MULTIPOLYGON (', 'POLYGON '), {polygons}, if({is_multi}, ')', ''))"
    )


def polygon_sql(*corners: Corner) -> str:
    """Return SQL for a shape with a single closed ring through the given corners."""
    ring = ", ".join(
        f"named_struct('x', {x}, 'y', {y})" for x, y in (*corners, corners[0])
    )
    return f"array(array(array({ring})))"


def make_box(min_x: str, min_y: str, max_x: str, max_y: str) -> Column:
    """Build a bounding box from its four bounds."""
    return expr(
        f"named_struct('min_x', {min_x}, 'min_y', {min_y}, 'max_x', {max_x}, 'max_y', {max_y})"
    )


def point_box(x: str, y: str) -> Column:
    """Build the bounding box of a single point."""
    return make_box(x, y, x, y)


def ring_edges_sql(ring: str) -> str:
    """Return SQL for a ring's edges as ``array<struct<x1, y1, x2, y2>>``."""
    return f"""
        transform(slice({ring}, 2, size({ring})), (_to, _i) ->
            named_struct('x1', {ring}[_i].x, 'y1', {ring}[_i].y, 'x2', _to.x, 'y2', _to.y))"""


def shape_edges_sql(shape: str) -> str:
    """Return SQL for the edges of every ring in a shape."""
    return f"flatten(transform(flatten({shape}), _ring -> {ring_edges_sql('_ring')}))"


def let_binding_sql(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` in ``body``.

    Spark does not apply common subexpression elimination inside lambda functions.
    """
    return f"transform(array({value}), {name} -> {body})[0]"
