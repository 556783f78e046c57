"""Replay archived feeds through the streaming jobs."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from firegrid.schemas import TABLE_SCHEMAS
from firegrid.sources import storage
from firegrid.sources.files import read_table, table_path, write_csv
from firegrid.sources.topics import BatchLimit, stream_parquet
from firegrid.streaming.runtime import StreamSettings


def create_replay_settings(spark: SparkSession) -> StreamSettings:
    """Create settings to process all available input from a new checkpoint and then stop."""
    return StreamSettings(storage.create_scratch_dir(spark, "progress"), drain=True)


def replay_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream an archived feed file by file, for jobs that do not depend on arrival order."""
    return stream_parquet(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name], BatchLimit()
    )


def replay_in_order(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream an archived feed with its micro-batches in arrival order.

    Jobs order the rows within a batch themselves, so a feed that fits in one is not sorted first.
    """
    path = table_path(data_dir, table_name)
    limit = BatchLimit()
    if storage.size_bytes(
        spark, storage.require_path(spark, path, table_name)
    ) > limit.max_bytes(spark):
        path = write_replay_files(spark, data_dir, table_name)
    return stream_parquet(spark, path, TABLE_SCHEMAS[table_name], limit)


def write_replay_files(
    spark: SparkSession, data_dir: str, table_name: str, as_csv: bool = False
) -> str:
    """Copy an archived feed to a new directory, sorted by arrival order, and return its path.

    The file source orders files by modification time, so the part files get ascending timestamps.
    """
    df = read_table(spark, data_dir, table_name)
    df = df.orderBy(df.columns[0])
    output_dir = f"{storage.create_scratch_dir(spark, table_name)}/landed"
    if as_csv:
        write_csv(df, output_dir)
    else:
        df.write.parquet(output_dir)
    part_files = [
        part for part in storage.children(spark, output_dir) if part.startswith("part-")
    ]
    base_mtime_ms = (int(time.time()) - len(part_files)) * 1000
    for index, part in enumerate(
        sorted(part_files, key=lambda part: (len(part), part))
    ):
        storage.set_modification_time(
            spark, f"{output_dir}/{part}", base_mtime_ms + index * 1000
        )
    return output_dir
