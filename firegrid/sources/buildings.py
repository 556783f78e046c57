"""Readers and writers for the footprint and facility tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from firegrid import schemas
from firegrid.functions.values import Region
from firegrid.sources.files import read_parquet, repartition_small_scan, table_path
from firegrid.sources.storage import (
    repartition_sorted_ranges,
    materialize,
    require_path,
)

log = logging.getLogger(__name__)


def read_footprints(
    spark: SparkSession, path: str, near: Region | None = None
) -> DataFrame:
    """Read footprints stored as WKB in ``geometry``, WKT in ``wkt``, or a mix of both.

    With ``near``, the scan skips rows whose stored bounding box, if any, lies outside that region.
    """
    footprints = read_parquet(
        spark,
        path,
        {**schemas.FOOTPRINT_SCHEMA, **schemas.BOUNDS_SCHEMA},
        "footprint table",
    )
    if near:
        footprints = footprints.filter(
            f"min_lon IS NULL OR (min_lon <= {near.east!r}D AND max_lon >= {near.west!r}D"
            f" AND min_lat <= {near.north!r}D AND max_lat >= {near.south!r}D)"
        )
    return repartition_small_scan(footprints.select(*schemas.FOOTPRINT_SCHEMA))


def read_facilities(spark: SparkSession, path: str) -> DataFrame:
    """Read essential facilities from an unpartitioned table or one partitioned by cell.

    A partitioned table also exposes ``cell``; filtering or joining on it enables partition pruning.
    """
    reader = spark.read.schema(schemas.to_ddl(schemas.FACILITY_SCHEMA))
    return repartition_small_scan(
        reader.parquet(require_path(spark, path, "facility table"))
    )


def load_footprint_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The footprint table of a data folder."""
    return read_footprints(spark, table_path(data_dir, "footprints"))


def load_facility_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The facility table of a data folder."""
    return read_facilities(spark, table_path(data_dir, "facilities"))


def overwrite_partitioned_by_cell(
    facilities: DataFrame, path: str, cell_col: str = "cell"
) -> DataFrame:
    """Overwrite ``path`` with the facilities partitioned by ``cell_col``, and read the table back.

    Rows are range-partitioned evenly across tasks, so a typical cell gets one file and a dense
    cell gets several.
    """
    materialized = materialize(facilities, "by-cell")
    row_count = materialized.count()
    sorted_facilities = repartition_sorted_ranges(
        materialized, cell_col, "facility_id", rows=row_count
    )
    writer = sorted_facilities.write.mode("overwrite").partitionBy(cell_col)
    writer.option("partitionOverwriteMode", "static").parquet(path)
    log.info("wrote %d facilities to %s", row_count, path)
    return facilities.sparkSession.read.schema(facilities.schema).parquet(path)
