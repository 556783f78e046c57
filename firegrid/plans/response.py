"""Fire response planning: nearest stations, staging sites and structure-to-structure spread."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor

from firegrid.functions.grid import cell_size_deg
from firegrid.functions.sphere import METRES_PER_DEGREE
from firegrid.functions.text import contains_ignoring_case
from firegrid.operators.geometry import join_within_distance, readable_shapes
from firegrid.operators.graphs import hops_from_seeds
from firegrid.operators.kmeans import kmeans_centres, with_nearest_centre
from firegrid.operators.nearest import nearest_join
from firegrid.plans.events import fires_in
from firegrid.plans.hotspots import FEED_REGION
from firegrid.sources.buildings import load_facility_table, load_footprint_table
from firegrid.sources.storage import materialize

STAGING_SITES = 8
STAGING_TOLERANCE_DEG = 0.001

IGNITION_METRES = 100.0
JUMP_METRES = 50.0
MAX_JUMPS = 20
REACH_LEVEL = 17
"""Grid level (cells about 300 metres wide) used to prune buildings far from every seed."""


def find_nearest_stations(fires: DataFrame, facilities: DataFrame) -> DataFrame:
    """Find the nearest station to each geolocated fire, by centroid distance in planar degrees."""
    stations = facilities.filter(
        contains_ignoring_case("building_type", "fire station")
    )
    station_points = readable_shapes(stations).selectExpr(
        "facility_id", "building_name", "centroid_lon AS x", "centroid_lat AS y"
    )
    fire_points = fires.selectExpr("arrival_no", "longitude AS x", "latitude AS y")
    nearest = nearest_join(fire_points, station_points, "arrival_no", "facility_id")
    return nearest.withColumnRenamed("distance", "distance_deg")


def select_staging_sites(
    fires: DataFrame, num_sites: int = STAGING_SITES, seed: int = 0
) -> DataFrame:
    """Select staging sites by k-means, with each site's fire count and sum of squared distances."""
    by_location = fires.groupBy(col("longitude").alias("x"), col("latitude").alias("y"))
    weighted_points = materialize(
        by_location.agg(count("*").alias("weight")), "fire-spots"
    )
    centres = kmeans_centres(weighted_points, num_sites, STAGING_TOLERANCE_DEG, seed)
    return (
        with_nearest_centre(weighted_points, centres)
        .groupBy(
            col("centre_no").alias("site_no"),
            col("centre")[0].alias("longitude"),
            col("centre")[1].alias("latitude"),
        )
        .agg(F.sum("weight").alias("fires"), expr("sum(weight * cost) AS cost"))
    )


def simulate_structure_spread(
    fires: DataFrame,
    footprints: DataFrame,
    ignition_radius_m: float = IGNITION_METRES,
    jump_distance_m: float = JUMP_METRES,
    max_jumps: int = MAX_JUMPS,
) -> DataFrame:
    """Simulate fire spread between centroids, returning each reached building's hops and seed.

    Buildings that share a centroid burn together, so they form one graph node identified by
    their lowest ID and duplicates add no edges. The graph also omits edges into seeds, which are
    already burning, and prunes buildings beyond the maximum spread distance from every seed.
    """
    src_coords = ("centroid_lon", "centroid_lat")
    dst_coords = ("longitude", "latitude")
    buildings = readable_shapes(footprints).select("footprint_id", *src_coords)
    buildings = materialize(buildings, "centroids")
    nodes = materialize(
        buildings.groupBy(*src_coords).agg(F.min("footprint_id").alias("node")), "nodes"
    )
    ignited = join_within_distance(
        nodes,
        fires.select(*dst_coords).distinct(),
        src_coords,
        dst_coords,
        ignition_radius_m,
    )
    seeds = materialize(ignited.selectExpr("node", "node AS seed").distinct(), "seeds")
    nodes = materialize(
        _prefilter_nodes_near_seeds(nodes, seeds, max_jumps * jump_distance_m),
        "reachable",
    )
    non_seed_nodes = (
        nodes.join(seeds, "node", "left_anti")
        .select(*src_coords, "node")
        .toDF(*dst_coords, "dst")
    )
    neighbour_pairs = join_within_distance(
        nodes, non_seed_nodes, src_coords, dst_coords, jump_distance_m
    )
    edges = materialize(
        neighbour_pairs.filter("node != dst").selectExpr("node AS src", "dst"), "jumps"
    )
    return (
        hops_from_seeds(edges, seeds, max_jumps)
        .join(nodes, "node")
        .join(buildings, list(src_coords))
        .selectExpr(
            "footprint_id", "hops", "if(hops = 0, footprint_id, seed) AS seed_id"
        )
    )


def _prefilter_nodes_near_seeds(
    nodes: DataFrame, seeds: DataFrame, radius_m: float
) -> DataFrame:
    """Return a superset of the nodes within ``radius_m`` of a seed, using grid cell corners."""
    cell_size = cell_size_deg(REACH_LEVEL)
    corner_cols = {"x": "centroid_lon", "y": "centroid_lat"}
    gridded_nodes = nodes.withColumns(
        {
            axis: floor(col(coord) / cell_size) * cell_size
            for axis, coord in corner_cols.items()
        }
    )
    seed_cells = (
        gridded_nodes.join(seeds, "node", "left_semi")
        .select(*corner_cols)
        .distinct()
        .toDF("u", "v")
    )
    buffer_m = 2 * math.sqrt(2) * cell_size * METRES_PER_DEGREE
    cells = gridded_nodes.select(*corner_cols).distinct()
    nearby_cells = join_within_distance(
        seed_cells, cells, ("u", "v"), ("x", "y"), radius_m + buffer_m
    )
    return gridded_nodes.join(
        nearby_cells.select(*corner_cols).distinct(), list(corner_cols), "left_semi"
    ).drop(*corner_cols)


def nearest_fire_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest fire station for every fire, with no distance limit."""
    return find_nearest_stations(
        fires_in(spark, data_dir), load_facility_table(spark, data_dir)
    )


def staging_site_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select eight staging sites by clustering the region's historical fires."""
    return select_staging_sites(fires_in(spark, data_dir).filter(FEED_REGION.holds()))


def structure_spread_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buildings reachable from historical fires by structure-to-structure spread."""
    return simulate_structure_spread(
        fires_in(spark, data_dir), load_footprint_table(spark, data_dir)
    )
