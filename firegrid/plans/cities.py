"""Facility queries for city map views.

A city's view is a block of building cells, so every query here is an equi-join on the cell. If the
facility table is partitioned by ``cell``, or sorted by it within coarser ``region`` partitions, the
scan reads only the partitions and Parquet pages of the requested cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    row_number,
)

from firegrid.functions import grid
from firegrid.functions.grid import BUILDING_LEVEL
from firegrid.functions.text import category
from firegrid.functions.values import is_valid_position
from firegrid.operators.geometry import readable_shapes, with_shape
from firegrid.operators.hot_keys import with_key_aggregates
from firegrid.plans.alerts import load_alerts, get_latest_alerts
from firegrid.sources.buildings import load_facility_table
from firegrid.sources.files import read_table
from firegrid.sources.sorted_table import SMALL_PAGE_OPTIONS, build_block_filter
from firegrid.sources.storage import materialize, create_scratch_dir

CITY_MARGIN_DEG = 0.1
ZOOM_MARGINS_DEG = (0.1, 0.3, 0.6)
WINDOW_MARGIN_DEG = 0.05
REGION_LEVEL = 9
"""Cells about 70 kilometres wide: a city's view spans at most four of them."""
VIEW_RANGES = 160
"""A view spans at least 21 cell id ranges, so this lets a scan filter keep several cities separate."""

# Latitude and longitude of the place names accepted on the command line.
PLACES = {
    "California": (36.7783, -119.4179),
    "Riverside": (33.9533, -117.3961),
    "Los Angeles": (34.0522, -118.2437),
    "San Francisco": (37.7749, -122.4194),
    "San Diego": (32.7157, -117.1611),
    "Sacramento": (38.5816, -121.4944),
}


def create_single_city_registry(spark: SparkSession, place: str) -> DataFrame:
    """Create a one-row city registry from a name in ``PLACES`` or a ``lat,lon`` string."""
    try:
        lat, lon = PLACES.get(place) or map(float, place.split(","))
    except ValueError:
        raise ValueError(
            f"expected lat,lon or one of {', '.join(PLACES)}, got {place}"
        ) from None
    return spark.sql("SELECT 1L AS city_id, ? AS latitude, ? AS longitude", [lat, lon])


def with_cell(facilities: DataFrame) -> DataFrame:
    """Add the centroid's ``cell``, dropping unparseable shapes; a no-op if the column exists."""
    if "cell" in facilities.columns:
        return facilities
    parsed = with_shape(facilities).filter("box IS NOT NULL")
    cell = grid.point_to_cell("centroid_lon", "centroid_lat")
    return parsed.select(*facilities.columns, cell.alias("cell"))


def write_partitioned_by_region(facilities: DataFrame, path: str) -> DataFrame:
    """Write the facilities into a few large partitions, one per ``region``, sorted by ``cell``."""
    indexed = _with_region(with_cell(facilities))
    sorted_facilities = indexed.hint("rebalance", "region").sortWithinPartitions(
        "region", "cell"
    )
    writer = sorted_facilities.write.options(
        partitionOverwriteMode="static", **SMALL_PAGE_OPTIONS
    )
    writer.parquet(path, "overwrite", partitionBy="region")
    return facilities.sparkSession.read.schema(indexed.schema).parquet(path)


def _with_region(df: DataFrame) -> DataFrame:
    return df.withColumn("region", grid.cell_parent("cell", REGION_LEVEL))


def facilities_near(
    cities: DataFrame, facilities: DataFrame, margin_deg: float = CITY_MARGIN_DEG
) -> DataFrame:
    """Return the facilities whose ``cell`` is in each city's view, with their category."""
    view_cells = grid.cell_disk(
        grid.point_to_cell("longitude", "latitude"), grid.rings_for_margin(margin_deg)
    )
    city_cells = cities.filter(is_valid_position()).select(
        "city_id", explode(view_cells).alias("cell")
    )
    join_keys = [name for name in ("region", "cell") if name in facilities.columns]
    return facilities.join(_with_region(city_cells), join_keys).select(
        "city_id",
        "facility_id",
        "building_type",
        "building_name",
        category().alias("category"),
    )


def scan_near(
    cities: DataFrame, table: DataFrame, margin_deg: float = CITY_MARGIN_DEG
) -> DataFrame:
    """Filter a table to roughly the cities' views using predicate pushdown on its stored ``cell``."""
    x, y = grid.cell_xy("longitude", "latitude", BUILDING_LEVEL)
    rings = grid.rings_for_margin(margin_deg)
    min_xy = (greatest(index - rings, lit(0)) for index in (x, y))
    view_bounds = cities.filter(is_valid_position()).select(
        *min_xy, x + rings, y + rings
    )
    return table.filter(
        build_block_filter("cell", view_bounds, BUILDING_LEVEL, VIEW_RANGES)
    )


def flag_at_risk(
    facilities: DataFrame, alerts: DataFrame, source: str = "all"
) -> DataFrame:
    """Add ``at_risk``: whether the facility's name appears in the source's latest 500 alerts."""
    named_alerts = get_latest_alerts(alerts, source=source).filter(
        "building_name != ''"
    )
    at_risk_names = broadcast(
        named_alerts.selectExpr("building_name", "true AS at_risk").distinct()
    )
    return (
        facilities.join(at_risk_names, "building_name", "left")
        .select(*facilities.columns, "at_risk")
        .fillna(False, "at_risk")
    )


def count_by_category(city_facilities: DataFrame) -> DataFrame:
    """Count facilities per city and category, with each category's rank and the city's total."""
    city_window = Window.partitionBy("city_id")
    return (
        city_facilities.groupBy("city_id", "category")
        .agg(count("*").alias("facilities"))
        .withColumn("view_total", F.sum("facilities").over(city_window))
        .withColumn(
            "place",
            row_number().over(city_window.orderBy(desc("facilities"), "category")),
        )
    )


def estimate_scan_sizes(
    cities: DataFrame,
    facilities: DataFrame,
    margins_deg: Sequence[float] = ZOOM_MARGINS_DEG,
) -> DataFrame:
    """Count the cells and facilities that a pruned scan has to load for each city and margin."""
    cell_counts = materialize(facilities.groupBy("cell").count(), "cell-counts")
    zoom_structs = ", ".join(
        f"struct({grid.rings_for_margin(margin)} AS rings, {margin!r}D AS margin)"
        for margin in margins_deg
    )
    view_cells = grid.cell_disk(
        grid.point_to_cell("longitude", "latitude"), col("rings")
    )
    return (
        cities.selectExpr("*", f"inline(array({zoom_structs}))")
        .withColumn("cell", explode(view_cells))
        .join(cell_counts, "cell", "left")
        .groupBy("city_id", "rings", "margin")
        .agg(
            count("*").alias("disk_cells"),
            count("count").alias("occupied_cells"),
            coalesce(F.sum("count"), lit(0)).alias("facilities"),
        )
        .withColumn(
            "share", col("facilities") / cell_counts.agg(F.sum("count")).scalar()
        )
    )


def visible_facilities(
    cities: DataFrame, facilities: DataFrame, margin_deg: float = WINDOW_MARGIN_DEG
) -> DataFrame:
    """Return facilities whose centroid is strictly inside each city's viewport, with their count."""
    west = col("longitude") - margin_deg
    east = col("longitude") + margin_deg
    south = col("latitude") - margin_deg
    north = col("latitude") + margin_deg
    min_xy, max_xy = (
        grid.cell_xy(*corner, BUILDING_LEVEL)
        for corner in ((west, south), (east, north))
    )
    viewport_cells = cities.withColumn(
        "cell", explode(grid.cells_in_range(*min_xy, *max_xy, BUILDING_LEVEL))
    )
    lon = col("centroid_lon")
    lat = col("centroid_lat")
    if "cell" in facilities.columns:
        candidates = readable_shapes(facilities.join(viewport_cells, "cell"))
    else:
        indexed = readable_shapes(facilities).withColumn(
            "cell", grid.point_to_cell(lon, lat)
        )
        candidates = indexed.join(viewport_cells, "cell")
    in_viewport = candidates.filter(
        (west < lon) & (lon < east) & (south < lat) & (lat < north)
    )
    columns = ("city_id", "facility_id", "building_name", lon, lat)
    # The rows and their counts reuse this step's shuffle, so the facilities are read only once.
    visible = in_viewport.select(*columns).distinct()
    aggregates = {"viewport_count": count("*")}
    return with_key_aggregates(
        visible, "city_id", "facility_id", aggregates, store=False
    )


def city_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categorised facilities around each city, flagging those named in the latest alerts."""
    path = f"{create_scratch_dir(spark, 'facilities')}/by-region"
    facilities = write_partitioned_by_region(load_facility_table(spark, data_dir), path)
    cities = read_table(spark, data_dir, "cities")
    city_facilities = facilities_near(cities, scan_near(cities, facilities))
    return flag_at_risk(city_facilities, load_alerts(spark, data_dir))


def city_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of facility categories in each city's view."""
    facilities = with_cell(load_facility_table(spark, data_dir))
    return count_by_category(
        facilities_near(read_table(spark, data_dir, "cities"), facilities)
    )


def city_cell_disks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which share of the facility table each city's map loads at each zoom."""
    facilities = with_cell(load_facility_table(spark, data_dir))
    return estimate_scan_sizes(read_table(spark, data_dir, "cities"), facilities)


def viewport_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facilities whose centroid is inside each city's map viewport."""
    return visible_facilities(
        read_table(spark, data_dir, "cities"), load_facility_table(spark, data_dir)
    )
