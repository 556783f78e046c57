"""Measures, indexes and extracts of the state-wide footprint table."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, radians, struct

from firegrid.functions import grid
from firegrid.functions.grid import BUILDING_LEVEL, OVERVIEW_LEVEL
from firegrid.functions.measures import point_count, ring_count
from firegrid.functions.shapes import shape_to_wkt
from firegrid.functions.sphere import METRES_PER_DEGREE
from firegrid.functions.values import Region, is_valid_position
from firegrid.functions.zones import polygon_zone
from firegrid.operators.geometry import filter_in_zone, readable_shapes, with_shape
from firegrid.operators.sampling import exact_sample
from firegrid.sources.buildings import load_footprint_table, read_footprints
from firegrid.sources.files import overwrite_parquet, table_path
from firegrid.sources.storage import create_scratch_dir

log = logging.getLogger(__name__)

# Default viewport for extracts: central Riverside.
VIEWPORT_LAT = 33.9533
VIEWPORT_LON = -117.3961
VIEWPORT_MARGIN_DEG = 0.04
SAMPLE_SIZE = 10_000
PYRAMID_LEVELS = (6, 8, 10, 12, 14)


def compute_extent(shapes: DataFrame) -> DataFrame:
    """Return one row with the row count, non-null geometry count, bounding box and its centre."""
    return shapes.selectExpr(
        "count(*) AS records",
        "count(box.min_x) AS readable",
        "min(box.min_x) AS min_lon",
        "min(box.min_y) AS min_lat",
        "max(box.max_x) AS max_lon",
        "max(box.max_y) AS max_lat",
        "(min(box.min_x) + max(box.max_x)) / 2 AS mid_lon",
        "(min(box.min_y) + max(box.max_y)) / 2 AS mid_lat",
    )


def filter_in_viewport(shapes: DataFrame, viewport: Region) -> DataFrame:
    """Keep the rows whose geometry overlaps or touches the viewport."""
    west, south, east, north = (f"({float(bound)!r}D)" for bound in viewport)
    corners = [(west, south), (east, south), (east, north), (west, north)]
    return filter_in_zone(shapes, polygon_zone(corners))


def sample_for_map(
    footprints: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Return a reproducible uniform sample of parseable footprints as WKT, with its map centre."""
    sample = exact_sample(
        footprints, "footprint_id", size, seed, usable=readable_shapes
    )
    centre = compute_extent(sample).select(struct("mid_lon", "mid_lat")).scalar()
    return sample.select(
        "footprint_id", shape_to_wkt().alias("wkt"), centre.alias("view")
    ).selectExpr(
        "footprint_id", "wkt", "view.mid_lon AS view_lon", "view.mid_lat AS view_lat"
    )


def build_density_pyramid(
    footprints: DataFrame, levels: Sequence[int] = PYRAMID_LEVELS
) -> DataFrame:
    """Count buildings per cell at each level, with each cell's share of its parent's count.

    ``levels`` must be ascending. Counts are computed at the finest level and rolled up; a parent's
    count is a window sum over its few children.
    """
    finest_level = levels[-1]
    level_structs = ", ".join(
        f"struct({level} AS level, {finest_level - level} AS up, {finest_level - parent_level} AS parent_up)"
        for level, parent_level in zip(levels, (levels[0], *levels))
    )
    parent_cell = "array(shiftright(x, parent_up), shiftright(y, parent_up))"
    parent_total = F.sum("buildings").over(Window.partitionBy("level", "parent"))
    return (
        readable_shapes(footprints)
        .groupBy(*grid.cell_xy("centroid_lon", "centroid_lat", finest_level))
        .count()
        .selectExpr(
            "cell_x AS x", "cell_y AS y", "count", f"inline(array({level_structs}))"
        )
        .selectExpr(
            "level",
            f"if(level > {levels[0]}, {parent_cell}, NULL) AS parent",
            "shiftright(x, up) AS cell_x",
            "shiftright(y, up) AS cell_y",
            "count",
        )
        .groupBy("level", "parent", "cell_x", "cell_y")
        .agg(F.sum("count").alias("buildings"))
        .withColumn("parent_share", col("buildings") / parent_total)
        .drop("parent")
    )


def extract_viewport(
    spark: SparkSession,
    footprints: str,
    output: str,
    lat: float = VIEWPORT_LAT,
    lon: float = VIEWPORT_LON,
    margin: float = VIEWPORT_MARGIN_DEG,
) -> DataFrame:
    """Write footprints that intersect a viewport as unclipped WKT, overwriting existing output."""
    # Centre and margin are decimal values, so round the bounds to remove floating-point error.
    bounds = (lon - margin, lat - margin, lon + margin, lat + margin)
    viewport = Region(*(float(f"{bound:.12f}") for bound in bounds))
    visible = filter_in_viewport(
        readable_shapes(read_footprints(spark, footprints, near=viewport)), viewport
    )
    columns = (
        "footprint_id",
        point_count().alias("points"),
        shape_to_wkt().alias("wkt"),
    )
    extract = overwrite_parquet(visible.select(*columns), output)
    log.info(
        "found %d buildings in the window; wrote them to %s", extract.count(), output
    )
    return extract


def viewport_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an extract of the footprints that intersect the default viewport."""
    output = f"{create_scratch_dir(spark, 'viewport')}/extract"
    return extract_viewport(spark, table_path(data_dir, "footprints"), output)


def footprint_explorer_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform sample of the footprint table small enough to render in a browser map."""
    return sample_for_map(load_footprint_table(spark, data_dir))


def footprint_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and parseable footprint counts, with their bounding box and its centre."""
    return compute_extent(with_shape(load_footprint_table(spark, data_dir)))


def footprint_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the polygon count, hole count, centroid and area of each parseable footprint."""
    square_degree_m2 = METRES_PER_DEGREE**2 * cos(radians("centroid_lat"))
    return readable_shapes(load_footprint_table(spark, data_dir)).select(
        "footprint_id",
        F.size("shape").alias("polygons"),
        (ring_count() - F.size("shape")).alias("holes"),
        "centroid_lon",
        "centroid_lat",
        (col("area_deg2") * square_degree_m2).alias("area_m2"),
    )


def footprint_cell_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each footprint's cell id (numeric and hex), parent cell and count of cells spanned."""
    x_span, y_span = (
        cell_index(f"box.max_{axis}", BUILDING_LEVEL).cast("bigint")
        - cell_index(f"box.min_{axis}", BUILDING_LEVEL)
        + 1
        for cell_index, axis in ((grid.cell_x, "x"), (grid.cell_y, "y"))
    )
    return (
        readable_shapes(load_footprint_table(spark, data_dir))
        .filter(is_valid_position("centroid_lat", "centroid_lon"))
        .withColumn("cell", grid.point_to_cell("centroid_lon", "centroid_lat"))
        .select(
            "footprint_id",
            "cell",
            grid.cell_parent("cell", OVERVIEW_LEVEL).alias("parent_cell"),
            grid.cell_to_hex("cell").alias("cell_hex"),
            (x_span * y_span).alias("cells_spanned"),
        )
    )


def footprint_density_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return building counts per cell at five zoom levels for multi-scale maps."""
    return build_density_pyramid(load_footprint_table(spark, data_dir))
