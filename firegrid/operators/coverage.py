"""Compute the ground area covered by many overlapping cones, counting overlaps once.

Cones are rasterized into bitmaps on an equal-area (sinusoidal) projection, packing 64 pixels of a
row into each ``bigint``. The union is then a ``bit_or`` aggregate, which merges co-located cones
map-side before the shuffle and needs no pairwise comparisons.

The largest cone in a group sets the pixel size, which bounds the work per cone and keeps that
cone's error below one percent. Smaller cones are rasterized more coarsely, but they contribute less
area and their errors cancel out, because each longitude strip offsets its pixel rows differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, expr

from firegrid.functions.sphere import METRES_PER_DEGREE
from firegrid.functions.zones import cone_corners, cone_zone
from firegrid.operators.frames import compute_once
from firegrid.sources.storage import repartition_sorted_ranges, materialize

MAX_RASTER_ROWS = 128
STRIP_DEG = 0.25
_GOLDEN_RATIO = "0.6180339887498949D"


def covered_area_km2(cones: DataFrame, key: str) -> DataFrame:
    """Return ``key`` and ``area_km2``, the area of the union of its ``cone`` values, if any."""
    sized_cones = materialize(
        _with_bbox_and_size(cones.select(key, "cone").distinct()), "cones"
    )
    pixel_sizes = sized_cones.groupBy(key).agg(
        (F.max("size") / MAX_RASTER_ROWS).alias("pixel")
    )
    clustered_cones = repartition_sorted_ranges(sized_cones, key, "cone")
    return (
        _rasterize(clustered_cones.join(materialize(pixel_sizes, "pixels"), key), key)
        .groupBy(key, "pixel", "strip", "row", "word")
        .agg(bit_or("bits").alias("bits"))
        .groupBy(key, "pixel")
        .agg(F.sum(bit_count("bits")).alias("pixels"))
        .selectExpr(
            key, f"pixels * pow(pixel * {METRES_PER_DEGREE / 1000!r}D, 2) AS area_km2"
        )
    )


def _with_bbox_and_size(cones: DataFrame) -> DataFrame:
    """Add the bounding ``box`` and ``size``: its height, or scaled width for flat polar cones."""
    height = "least(box.max_y, 90D) - greatest(box.min_y, -90D)"
    width = "least(box.max_x - box.min_x, 360D) * cos(radians(cone.y))"
    return (
        compute_once(cones, "box", cone_zone().box)
        .filter(f"{height} > 1e-12")
        .withColumn("size", expr(f"greatest({height}, {width} / 64)"))
    )


def _rasterize(cones: DataFrame, key: str) -> DataFrame:
    """Rasterize cones into 64-bit words, setting a bit per pixel whose sample point is covered."""
    corners = cone_corners()
    crossings = ", ".join(
        f"""if(({y1} <= y) != ({y2} <= y),
            {x1} + ({x2} - {x1}) * try_divide(y - {y1}, {y2} - {y1}), NULL)"""
        for (x1, y1), (x2, y2) in zip(corners, corners[1:] + corners[:1])
    )
    # Clamp the longitude range so that a cone covers a circle of latitude at most once.
    west = "greatest(box.min_x, cone.x - 180)"
    east = "least(box.max_x, cone.x + 180)"
    strips = f"sequence(floor({west} / {STRIP_DEG}D), floor({east} / {STRIP_DEG}D))"
    rows = "sequence(floor(greatest(box.min_y, -90) / pixel), floor(least(box.max_y, 90) / pixel))"
    start = f"greatest(least({crossings}), strip * {STRIP_DEG}D)"
    end = f"least(greatest({crossings}), (strip + 1) * {STRIP_DEG}D)"
    to_pixel_x = f"ceil({{}} * cos(radians(y)) / pixel + row * {_GOLDEN_RATIO})".format
    return (
        cones.selectExpr("*", f"explode({strips}) AS strip", f"explode({rows}) AS row")
        .selectExpr("*", f"(row + pmod(strip * {_GOLDEN_RATIO}, 1)) * pixel AS y")
        .filter("box.min_y <= y AND y < box.max_y AND abs(y) < 90")
        .selectExpr(
            "*",
            f"inline(array(struct({to_pixel_x(start)} AS start, {to_pixel_x(end)} AS end)))",
        )
        .filter("start < end")
        .selectExpr(
            "*",
            "explode(sequence(shiftright(start, 6), shiftright(end - 1, 6))) AS word",
        )
        .selectExpr(
            *(key, "pixel", "strip", "row", "word"),
            """shiftleft(-1L, int(greatest(start - word * 64, 0)))
                & shiftrightunsigned(-1L, int(greatest(word * 64 + 64 - end, 0))) AS bits""",
        )
    )
