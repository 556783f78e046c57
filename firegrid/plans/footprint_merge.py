"""Bringing newly delivered buildings into the footprint table, in place of those they retrace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, first, lit, min_by, struct

from firegrid.functions.overlap import intersection_over_union
from firegrid.functions.wkb import shape_to_wkb
from firegrid.operators.frames import compute_once, union_all
from firegrid.operators.geometry import FOOTPRINT_LEVEL, readable_shapes
from firegrid.operators.hot_keys import with_key_values
from firegrid.operators.spatial_join import spatial_join
from firegrid.plans.deliveries import parse_footprints
from firegrid.sources.buildings import read_footprints
from firegrid.sources.files import read_delivery_lines, overwrite_parquet, table_path
from firegrid.sources.storage import materialize, create_scratch_dir

MIN_OVERLAP = 0.5


def merge_deliveries(
    spark: SparkSession,
    footprints: str,
    deliveries: str,
    output: str,
    min_overlap: float = MIN_OVERLAP,
) -> DataFrame:
    """Write the merged ``footprints`` and their ``changes`` under ``output``; return the changes.

    A delivered and a stored building match if their intersection over union (IoU) is at least
    ``min_overlap``. Delivered buildings are marked ``replacing`` if matched, otherwise ``added``;
    stored buildings are marked ``retired`` if matched, otherwise ``kept``. Unparseable lines and
    geometries are dropped. Existing output is overwritten.
    """
    delivered = parse_footprints(read_delivery_lines(spark, deliveries))
    sources = [
        delivered.selectExpr("'delivered' AS origin", "footprint_id", "geometry"),
        read_footprints(spark, footprints).withColumn("origin", lit("stored")),
    ]
    buildings = (
        readable_shapes(union_all(sources))
        .selectExpr("origin", "footprint_id AS source_id", "shape", "box")
        .withColumn("geometry", shape_to_wkb("shape", lit(False)))
        .withColumn("outline", expr("unhex(sha1(concat(binary(origin), geometry)))"))
    )
    buildings = materialize(buildings, "buildings")
    building_keys = buildings.select("origin", "source_id", "outline")
    changes = with_key_values(
        building_keys, "outline", "source_id", _matches(buildings, min_overlap)
    )
    changes = changes.selectExpr(
        "origin",
        "source_id",
        """if(origin = 'stored', nvl2(matches, 'retired', 'kept'),
            nvl2(matches, 'replacing', 'added')) AS action""",
        "nvl(matches, 0) AS matches",
        "match_id",
        "overlap",
    )
    changes = overwrite_parquet(changes, f"{output}/changes")
    retired = changes.filter("action = 'retired'")
    merged = buildings.join(retired, ["origin", "source_id"], "left_anti")
    overwrite_parquet(
        merged.select("origin", "source_id", "geometry"), f"{output}/footprints"
    )
    return changes


def _matches(buildings: DataFrame, min_overlap: float) -> DataFrame:
    """Return the match count, lowest matching id and that match's IoU per matched ``outline``.

    Duplicate geometries are compared only once.
    """
    outlines = buildings.groupBy("origin", "outline").agg(
        first("shape").alias("shape"),
        first("box").alias("box"),
        count("*").alias("copies"),
        F.min("source_id").alias("first_id"),
    )
    outlines = materialize(outlines, "outlines")
    delivered, stored = (
        outlines.filter(col("origin") == origin).select(struct("*").alias(name))
        for name, origin in (("new", "delivered"), ("old", "stored"))
    )
    candidates = spatial_join(delivered, stored, "new.box", "old.box", FOOTPRINT_LEVEL)
    symmetric_pairs_expr = """stack(2, new.outline, old.copies, old.first_id,
        old.outline, new.copies, new.first_id) AS (outline, copies, first_id)"""
    return (
        compute_once(
            candidates,
            "overlap",
            F.round(intersection_over_union("new.shape", "old.shape"), 12),
        )
        .filter(col("overlap") >= min_overlap)
        .selectExpr(symmetric_pairs_expr, "overlap")
        .groupBy("outline")
        .agg(
            F.sum("copies").alias("matches"),
            F.min("first_id").alias("match_id"),
            min_by("overlap", "first_id").alias("overlap"),
        )
    )


def footprint_delivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries with the stored footprints and return each building's merge action."""
    footprints_path = table_path(data_dir, "footprints")
    deliveries_path = table_path(data_dir, "footprint_lines")
    return merge_deliveries(
        spark, footprints_path, deliveries_path, create_scratch_dir(spark, "merge")
    )
