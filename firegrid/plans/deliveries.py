"""From delivered GeoJSON feature collections to the columnar footprint table.

A delivery is one JSON document of several gigabytes with a feature on each line. It is read as
plain text, so that it splits among tasks and no schema has to be inferred.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from firegrid.functions.measures import measure_shape, point_count, ring_count
from firegrid.functions.shapes import shape_from_geojson, shape_to_wkt
from firegrid.functions.text import strip, remove_suffix
from firegrid.functions.wkb import shape_from_wkb, shape_to_wkb
from firegrid.operators.geometry import with_measures
from firegrid.operators.json_objects import decode_object
from firegrid.sources.files import (
    read_delivery_lines,
    overwrite_parquet,
    repartition_small_scan,
    table_path,
)
from firegrid.sources.storage import create_scratch_dir

log = logging.getLogger(__name__)

FEATURE_START = '{"type":"Feature"'
FEATURE_FIELDS = {"geometry": {"type": "string", "coordinates": "variant"}}


def extract_feature_lines(lines: DataFrame) -> DataFrame:
    """Extract feature lines into ``feature``, stripping the collection's trailing delimiters."""
    return (
        lines.withColumn("feature", strip("line_text"))
        .filter(col("feature").startswith(FEATURE_START))
        .withColumn("feature", remove_suffix("feature", ","))
        .withColumn("feature", remove_suffix("feature", "]}"))
        .drop("line_text")
    )


def parse_footprints(lines: DataFrame) -> DataFrame:
    """Parse features into footprints keyed by line number, dropping unparseable geometries.

    The bounding box is stored alongside the WKB so that readers can filter without decoding it.
    """
    features = decode_object(
        extract_feature_lines(lines), "feature", FEATURE_FIELDS, "parsed"
    ).selectExpr(
        "line_no", "parsed.geometry.type AS kind", "parsed.geometry.coordinates"
    )
    shapes = with_measures(
        features, measure_shape(shape_from_geojson("kind", "coordinates"))
    )
    return shapes.filter("shape IS NOT NULL").select(
        col("line_no").alias("footprint_id"),
        "kind",
        size("shape").alias("polygons"),
        ring_count().alias("rings"),
        point_count().alias("points"),
        col("box.min_x").alias("min_lon"),
        col("box.min_y").alias("min_lat"),
        col("box.max_x").alias("max_lon"),
        col("box.max_y").alias("max_lat"),
        shape_to_wkb("shape", col("kind") == "MultiPolygon").alias("geometry"),
    )


def extract_features(spark: SparkSession, deliveries: str, output: str) -> DataFrame:
    """Write the delivered features as line-delimited text, overwriting existing output."""
    features = extract_feature_lines(read_delivery_lines(spark, deliveries))
    features.select("feature").write.mode("overwrite").text(output)
    log.info("wrote %d features to %s", features.count(), output)
    return features


def ingest_footprints(spark: SparkSession, deliveries: str, output: str) -> DataFrame:
    """Write the footprint table, replacing earlier output, and return it as read back."""
    table = overwrite_parquet(
        parse_footprints(read_delivery_lines(spark, deliveries)), output
    )
    log.info("wrote %d footprints to %s", table.count(), output)
    return table


def feature_line_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a standalone JSON feature from each delivered feature line."""
    output = f"{create_scratch_dir(spark, 'features')}/lines"
    return extract_features(spark, table_path(data_dir, "footprint_lines"), output)


def footprint_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The footprint table built from the delivered lines, with its stored shapes shown as WKT."""
    output = f"{create_scratch_dir(spark, 'footprints')}/table"
    table = repartition_small_scan(
        ingest_footprints(spark, table_path(data_dir, "footprint_lines"), output)
    )
    return (
        table.withColumnRenamed("footprint_id", "line_no")
        .withColumn("shape", shape_from_wkb("geometry"))
        .withColumn("wkt", shape_to_wkt("shape", "kind = 'MultiPolygon'"))
        .drop("geometry", "shape")
    )
