"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the ``labels`` and ``benchmark`` tables. All stages except the last preserve the input schema,
regardless of column names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firegrid.llm.decontamination import drop_leaks
from firegrid.llm.jaccard_join import drop_near_duplicates
from firegrid.llm.queries import pack_documents, train_model_from_labels
from firegrid.llm.tables import read_table
from firegrid.sources import storage
from firegrid.sources.files import repartition_small_scan


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model, including those with null text or no words."""
    return train_model_from_labels(
        repartition_small_scan(docs), read_table(spark, sf_dir, "labels")
    ).keep(repartition_small_scan(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster."""
    return drop_near_duplicates(repartition_small_scan(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item; those with null or empty text are kept."""
    return drop_leaks(
        repartition_small_scan(docs), read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into sequences; null or empty text yields only the end token."""
    return pack_documents(repartition_small_scan(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = storage.create_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        with storage.short_lived_scratch(), storage.frugal(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
