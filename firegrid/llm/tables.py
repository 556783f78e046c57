"""Readers for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firegrid.sources import storage
from firegrid.sources.files import repartition_small_scan, table_path

COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality"),
    "benchmark": ("item_id", "text"),
    "embeddings": ("vec_id", "embedding"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as stored, with all of its columns."""
    return spark.read.parquet(
        storage.require_path(spark, table_path(data_dir, name), f"table {name}")
    )


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the columns the operators need, repartitioning small scans to use all cores."""
    return repartition_small_scan(
        read_table(spark, data_dir, name).select(*COLUMNS[name])
    )
