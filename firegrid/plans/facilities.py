"""Categories, search and state-wide density of the essential buildings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, count, explode, lit, when

from firegrid.functions.grid import OVERVIEW_LEVEL, cell_parent, cell_xy, unpack_cell
from firegrid.functions.text import category, contains_ignoring_case
from firegrid.operators.geometry import readable_shapes
from firegrid.operators.running import row_position, with_running_aggregates
from firegrid.sources.buildings import load_facility_table
from firegrid.sources.files import read_table
from firegrid.sources.storage import materialize

SAVED_SEARCHES = {"station": "Emergency", "center": "Medical", "academy": None}


def search_facilities(
    facilities: DataFrame, searches: Mapping[str, str | None]
) -> DataFrame:
    """Find facilities whose name contains a search term, filtered by the term's category if set.

    Each term's matches are numbered in name and id order. Geometries are decoded only for matches.
    """
    match_exprs = [
        when(
            contains_ignoring_case("building_name", term)
            & (col("category") == category_filter if category_filter else lit(True)),
            term,
        )
        for term, category_filter in searches.items()
    ]
    name_matches = facilities.withColumn("category", category()).withColumn(
        "term", explode(array_compact(array(*match_exprs)))
    )
    matches = readable_shapes(name_matches).select(
        "term",
        "facility_id",
        "building_name",
        "category",
        "centroid_lon",
        "centroid_lat",
    )
    order_by = ["building_name", "facility_id"]
    return with_running_aggregates(
        materialize(matches, "search"), ["term"], order_by, {"place": row_position()}
    )


def compute_density_overview(
    facilities: DataFrame, level: int = OVERVIEW_LEVEL
) -> DataFrame:
    """Count facilities by centroid cell, adding the grand total and cell count to each row.

    If the table already has a ``cell`` column, no geometries are read.
    """
    if "cell" in facilities.columns:
        cell_coords = facilities.select(
            *(index.cast("int") for index in unpack_cell(cell_parent("cell", level)))
        )
    else:
        cell_coords = readable_shapes(facilities).select(
            *cell_xy("centroid_lon", "centroid_lat", level)
        )
    grouped = cell_coords.toDF("cell_x", "cell_y").groupBy("cell_x", "cell_y")
    cell_counts = materialize(
        grouped.agg(count("*").alias("building_count")), "density"
    )
    totals = cell_counts.selectExpr(
        "struct(sum(building_count) AS state_total, count(*) AS cells)"
    )
    return cell_counts.withColumn("totals", totals.scalar()).select(
        *cell_counts.columns, "totals.*"
    )


def facility_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each facility as Medical, Education, Emergency or Civic/Other by building type."""
    facilities = read_table(spark, data_dir, "facilities")
    return facilities.select(
        "facility_id", "building_type", category().alias("category")
    )


def facility_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved name searches and return each match with its centroid for map navigation."""
    return search_facilities(load_facility_table(spark, data_dir), SAVED_SEARCHES)


def state_density_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facility counts per cell for the state-wide heat map."""
    return compute_density_overview(load_facility_table(spark, data_dir))
