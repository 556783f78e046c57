"""Cluster satellite detections into fire complexes and compute their perimeters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from firegrid.functions.measures import measure_shape
from firegrid.functions.predicates import intersects
from firegrid.functions.timestamps import DAY_S
from firegrid.operators.frames import filter_without_pushdown
from firegrid.operators.geometry import ZONE_LEVEL, distinct_shapes
from firegrid.operators.hot_keys import with_key_aggregates
from firegrid.operators.hulls import convex_hulls, hull_shape, hull_wkt
from firegrid.operators.linkage import linked_clusters
from firegrid.operators.spatial_join import spatial_join
from firegrid.plans.hotspots import detections, load_hotspots
from firegrid.sources.buildings import load_facility_table
from firegrid.sources.storage import materialize

LINK_METRES = 750.0
LINK_SECONDS = DAY_S


def cluster_detections(
    hotspots: DataFrame,
    link_metres: float = LINK_METRES,
    link_seconds: float = LINK_SECONDS,
) -> DataFrame:
    """Return each detection with its position and the id, size and time span of its complex.

    A complex is a connected component of detections linked within the distance and time
    thresholds. Its id is the minimum detection id in the component.
    """
    points = detections(hotspots).selectExpr(
        "detection_id AS id", "longitude", "latitude", "acquired_at AS moment"
    )
    clustered = linked_clusters(
        materialize(points, "detections"), link_metres, link_seconds
    )
    members = materialize(clustered, "members")
    aggregates = {
        "complex_id": F.min("id"),
        "complex_size": count("*"),
        "started_at": F.min("moment"),
        "last_seen_at": F.max("moment"),
    }
    enriched = with_key_aggregates(members, "cluster", "id", aggregates).drop(
        "cluster", "moment"
    )
    return enriched.withColumnRenamed("id", "detection_id")


def compute_complex_perimeters(
    clustered: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Compute each complex's convex hull, its area and the number of facilities it intersects."""
    points = clustered.selectExpr(
        "complex_id", "complex_size AS detections", "longitude AS x", "latitude AS y"
    )
    hulls = convex_hulls(points, "complex_id", "detections")
    hulls = materialize(hulls.withColumn("hull", measure_shape(hull_shape())), "hulls")
    shapes = distinct_shapes(facilities, count("*").alias("copies"))
    candidates = spatial_join(
        hulls.select("complex_id", "hull"), shapes, "hull.box", "box", ZONE_LEVEL
    )
    facility_counts = (
        filter_without_pushdown(candidates, intersects("hull.shape", "shape"))
        .groupBy("complex_id")
        .agg(F.sum("copies").alias("facilities"))
    )
    return hulls.join(facility_counts, "complex_id", "left").select(
        "complex_id",
        "detections",
        "hull.area_deg2",
        coalesce("facilities", lit(0)).alias("facilities"),
        hull_wkt().alias("perimeter_wkt"),
    )


def fire_complexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each satellite detection to a fire complex."""
    return cluster_detections(load_hotspots(spark, data_dir)).drop(
        "longitude", "latitude"
    )


def fire_complex_perimeters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fire complex's perimeter and the number of facilities it intersects."""
    clustered = cluster_detections(load_hotspots(spark, data_dir))
    return compute_complex_perimeters(clustered, load_facility_table(spark, data_dir))
