"""Index facilities by the H3 cell IDs that map clients use to render hexagons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, count, explode, lit, sort_array

from firegrid.functions.grid import cell_to_hex, rings_for_margin
from firegrid.functions.hexagons import disk_offsets, point_to_hexagon, hexagon_parent
from firegrid.functions.text import category
from firegrid.functions.values import is_valid_position
from firegrid.operators.frames import compute_once, union_all
from firegrid.operators.geometry import with_shape
from firegrid.operators.hot_keys import with_key_values
from firegrid.plans.cities import (
    CITY_MARGIN_DEG,
    ZOOM_MARGINS_DEG,
    create_single_city_registry,
)
from firegrid.schemas import FACILITY_SCHEMA
from firegrid.sources.buildings import (
    load_facility_table,
    read_facilities,
    overwrite_partitioned_by_cell,
)
from firegrid.sources.files import read_parquet, read_table, table_path
from firegrid.sources.storage import materialize, create_scratch_dir

BUILDING_RESOLUTION = 7
"""H3 resolution with cells of about 5 square kilometres."""
OVERVIEW_RESOLUTION = 4
"""H3 resolution with cells of about 1,800 square kilometres, for state-wide maps."""
MAX_LISTED_HEXAGONS = 50_000
"""Maximum IN-list size for partition pruning; larger sets are filtered by the join alone."""

_CENTROID_COLUMNS = ("centroid_lon", "centroid_lat")


def assign_hexagons(facilities: DataFrame) -> DataFrame:
    """Add centroid and ``hexagon`` columns, dropping facilities without a valid centroid."""
    valid_facilities = with_shape(facilities).filter(
        is_valid_position("centroid_lat", "centroid_lon")
    )
    hexagon = point_to_hexagon(*_CENTROID_COLUMNS, BUILDING_RESOLUTION)
    return compute_once(
        valid_facilities.select(*facilities.columns, *_CENTROID_COLUMNS),
        "hexagon",
        hexagon,
    )


def with_hexagon(facilities: DataFrame) -> DataFrame:
    """Add ``hexagon`` by renaming ``h3_res7`` if present, or computing it from the geometry."""
    if "h3_res7" in facilities.columns:
        return facilities.withColumnRenamed("h3_res7", "hexagon")
    return assign_hexagons(facilities).drop(*_CENTROID_COLUMNS)


def explode_hexagon_disks(
    points: DataFrame,
    lon_col: str,
    lat_col: str,
    rings: int,
    resolution: int = BUILDING_RESOLUTION,
) -> DataFrame:
    """Explode each distinct row into one row per ``hexagon`` within ``rings`` steps of its cell."""
    with_offsets = points.withColumn("_step", explode(disk_offsets(rings)))
    cells = compute_once(
        with_offsets, "hexagon", point_to_hexagon(lon_col, lat_col, resolution, "_step")
    )
    return cells.drop("_step").filter("hexagon IS NOT NULL").distinct()


def build_hexagon_index(facilities: DataFrame) -> DataFrame:
    """Return each facility's H3 cell and parent (as integer and hex) and the cell's neighbours.

    Neighbours are computed once per occupied cell, from an arbitrary facility in that cell.
    """
    indexed = assign_hexagons(facilities).selectExpr(
        "facility_id", *_CENTROID_COLUMNS, "hexagon AS h3_res7"
    )
    indexed = materialize(indexed, "hexagons")
    occupied_cells = indexed.select("h3_res7", *_CENTROID_COLUMNS).dropDuplicates(
        ["h3_res7"]
    )
    neighbours = (
        explode_hexagon_disks(occupied_cells, *_CENTROID_COLUMNS, rings=1)
        .filter("hexagon != h3_res7")
        .groupBy("h3_res7")
        .agg(sort_array(collect_list(cell_to_hex("hexagon"))).alias("neighbours"))
    )
    parent = hexagon_parent("h3_res7", OVERVIEW_RESOLUTION)
    return with_key_values(indexed, "h3_res7", "facility_id", neighbours).select(
        "facility_id",
        *_CENTROID_COLUMNS,
        "h3_res7",
        cell_to_hex("h3_res7").alias("h3_res7_hex"),
        parent.alias("h3_res4"),
        cell_to_hex(parent).alias("h3_res4_hex"),
        "neighbours",
    )


def compute_hexagon_density(
    facilities: DataFrame, resolution: int = OVERVIEW_RESOLUTION
) -> DataFrame:
    """Count facilities per occupied parent cell at a coarser resolution."""
    parent = cell_to_hex(hexagon_parent("hexagon", resolution)).alias("h3_index")
    return (
        with_hexagon(facilities).groupBy(parent).agg(count("*").alias("building_count"))
    )


def load_facilities_within_rings(
    cities: DataFrame, facilities: DataFrame, *rings: int
) -> DataFrame:
    """Return the categorised facilities in each city's H3 disk, for each radius in ``rings``.

    If the table is partitioned by hexagon, the scan is pruned to the partitions in those disks,
    provided they span at most ``MAX_LISTED_HEXAGONS`` cells.
    """
    centres = cities.filter(is_valid_position()).select(
        "city_id", "longitude", "latitude"
    )
    disks = union_all(
        explode_hexagon_disks(centres, "longitude", "latitude", radius).withColumn(
            "rings", lit(radius)
        )
        for radius in rings
    )
    if "h3_res7" in facilities.columns:
        target_cells = disks.select("hexagon").distinct().take(MAX_LISTED_HEXAGONS + 1)
        if 0 < len(target_cells) <= MAX_LISTED_HEXAGONS:
            in_list = ", ".join(str(row.hexagon) for row in target_cells)
            facilities = facilities.filter(f"h3_res7 IN ({in_list})")
    matched = with_hexagon(facilities).join(disks, "hexagon")
    h3_index = cell_to_hex("hexagon").alias("h3_index")
    return matched.select(
        "city_id", "rings", h3_index, *FACILITY_SCHEMA, category().alias("category")
    )


def load_hexagon_views(
    cities: DataFrame, facilities: DataFrame, margin_deg: float = CITY_MARGIN_DEG
) -> DataFrame:
    """Return the categorised facilities in the H3 disk for each city's map view."""
    return load_facilities_within_rings(
        cities, facilities, rings_for_margin(margin_deg)
    ).select(
        "city_id",
        "facility_id",
        "h3_index",
        "building_type",
        "building_name",
        "category",
    )


def export_by_hexagon(spark: SparkSession, facilities: str, output: str) -> DataFrame:
    """Write the facilities partitioned by ``h3_res7``, overwriting existing output."""
    indexed = assign_hexagons(read_facilities(spark, facilities)).withColumnRenamed(
        "hexagon", "h3_res7"
    )
    return overwrite_partitioned_by_cell(indexed, output, "h3_res7")


def read_by_hexagon(spark: SparkSession, table: str) -> DataFrame:
    """Read the partitioned table written by :func:`export_by_hexagon`."""
    return read_parquet(
        spark, table, {**FACILITY_SCHEMA, "h3_res7": "bigint"}, "table of hexagons"
    )


def load_map(spark: SparkSession, place: str, table: str, rings: int = 10) -> DataFrame:
    """Load the facilities around a place name or "lat,lon" from an H3-partitioned table."""
    facilities = load_facilities_within_rings(
        create_single_city_registry(spark, place), read_by_hexagon(spark, table), rings
    )
    return facilities.drop("city_id", "rings")


def load_overview(spark: SparkSession, table: str) -> DataFrame:
    """Count facilities per resolution-4 cell using the cell IDs of an H3-partitioned table."""
    return compute_hexagon_density(read_by_hexagon(spark, table))


def hexagon_map_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build city maps at three zoom levels and the state overview from one partitioned table."""
    table = f"{create_scratch_dir(spark, 'hexagons')}/table"
    export_by_hexagon(spark, table_path(data_dir, "facilities"), table)
    cities = read_table(spark, data_dir, "cities")
    ring_counts = map(rings_for_margin, ZOOM_MARGINS_DEG)
    city_maps = (
        load_facilities_within_rings(
            cities, read_by_hexagon(spark, table), *ring_counts
        )
        .groupBy(lit("city").alias("map_view"), "city_id", "rings", "h3_index")
        .agg(
            count("*").alias("building_count"),
            sort_array(collect_list("facility_id")).alias("facility_ids"),
        )
    )
    return union_all(
        [city_maps, load_overview(spark, table).withColumn("map_view", lit("state"))]
    )


def hexagon_cell_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's resolution-7 cell, resolution-4 parent and neighbouring cells."""
    return build_hexagon_index(load_facility_table(spark, data_dir))


def hexagon_density_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facilities per resolution-4 cell for the state-wide heat map."""
    return compute_hexagon_density(load_facility_table(spark, data_dir))


def city_hexagon_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facilities within ten H3 rings of each city."""
    return load_hexagon_views(
        read_table(spark, data_dir, "cities"), load_facility_table(spark, data_dir)
    )
