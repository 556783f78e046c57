"""Faults of the footprint table that would distort spatial joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, when

from firegrid.functions.predicates import has_self_crossing, intersects, is_collinear
from firegrid.operators.frames import filter_without_pushdown, union_all
from firegrid.operators.geometry import FOOTPRINT_LEVEL, readable_shapes, with_shape
from firegrid.operators.spatial_join import spatial_join
from firegrid.sources.buildings import load_footprint_table
from firegrid.sources.storage import materialize


def find_footprint_issues(footprints: DataFrame) -> DataFrame:
    """Find footprints with missing, unparseable, collinear, self-crossing or duplicate geometry.

    Only the first issue in that order is reported. Duplicates are detected by a 128-bit hash of
    the decoded geometry, which is independent of the encoding and avoids shuffling geometries.
    ``copy_of`` is the lowest id with the same geometry.
    """
    problem = (
        when(isnull("geometry") & isnull("wkt"), "missing")
        .when(isnull("shape"), "unreadable")
        .when(is_collinear(), "flat")
        .when(has_self_crossing(), "self_crossing")
    )
    ring_sizes = (
        "transform(shape, _rings -> array_append(transform(_rings, _r -> size(_r)), 0))"
    )
    hash_columns = [
        expr(f"xxhash64({salt}, {ring_sizes}, shape) AS digest_{salt}")
        for salt in (1, 2)
    ]
    audited = with_shape(footprints).select(
        "footprint_id", problem.alias("problem"), *hash_columns
    )
    audited = materialize(audited, "audit")

    valid = audited.filter("problem IS NULL")
    duplicate_groups = (
        valid.groupBy("digest_1", "digest_2")
        .agg(F.min("footprint_id").alias("copy_of"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = valid.join(duplicate_groups, ["digest_1", "digest_2"]).filter(
        "footprint_id > copy_of"
    )
    return union_all(
        [
            audited.filter("problem IS NOT NULL").select("footprint_id", "problem"),
            duplicates.selectExpr("footprint_id", "'copy' AS problem", "copy_of"),
        ]
    )


def find_overlapping_pairs(footprints: DataFrame) -> DataFrame:
    """Find all pairs of parseable footprints that overlap or touch, flagging identical ones."""
    shapes = readable_shapes(footprints).select("footprint_id", "shape", "box")
    shapes = materialize(shapes, "shapes")
    left, right = (
        shapes.toDF(f"{side}_id", f"{side}_shape", f"{side}_box")
        for side in ("left", "right")
    )
    is_identical = expr("left_shape = right_shape")
    candidates = spatial_join(left, right, "left_box", "right_box", FOOTPRINT_LEVEL)
    shapes_intersect = is_identical | intersects("left_shape", "right_shape")
    pairs = filter_without_pushdown(
        candidates.filter("left_id < right_id"), shapes_intersect
    )
    return pairs.select("left_id", "right_id", is_identical.alias("identical"))


def footprint_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored footprints with missing, invalid or duplicate geometry."""
    return find_footprint_issues(load_footprint_table(spark, data_dir))


def footprint_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored footprints that overlap or touch, which may indicate duplicate buildings."""
    return find_overlapping_pairs(load_footprint_table(spark, data_dir))
