"""Readers and writers for Parquet tables, CSV extracts and plain text, with explicit schemas."""

from __future__ import annotations

from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, monotonically_increasing_id

from firegrid import schemas
from firegrid.functions.values import finite_or_null
from firegrid.operators.running import (
    row_position,
    running_sum,
    with_running_aggregates,
)
from firegrid.schemas import ColumnTypes, to_ddl
from firegrid.sources import storage

MIN_TASK_BYTES = 256 * 1024
ROW_GROUP_BYTES = 128 * 1024 * 1024

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
}
# An empty field is null and "" is an empty string. Spark only distinguishes the two if
# nullValue is set to a separate sentinel.
CSV_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": "true", "nullValue": "\x00null"}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory with its declared schema."""
    return read_parquet(
        spark,
        table_path(data_dir, table_name),
        schemas.TABLE_SCHEMAS[table_name],
        f"table {table_name}",
    )


def read_parquet(
    spark: SparkSession, path: str, schema: ColumnTypes, description: str
) -> DataFrame:
    """Read Parquet files; missing columns are null. ``description`` labels the not-found error."""
    df = spark.read.schema(to_ddl(schema)).parquet(
        storage.require_path(spark, path, description)
    )
    return nullify_non_finite(df, schema)


def nullify_non_finite(df: DataFrame, schema: ColumnTypes) -> DataFrame:
    """Select the schema's columns, replacing NaN and infinite values with null.

    ``latitude``, ``longitude`` and bounds are left unchanged to preserve predicate pushdown;
    position filters already reject non-finite values.
    """
    double_cols = {name for name, dtype in schema.items() if dtype == "double"}
    double_cols -= {"latitude", "longitude", *schemas.BOUNDS_SCHEMA}
    return df.select(
        *(
            finite_or_null(name).alias(name) if name in double_cols else name
            for name in schema
        )
    )


def overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the DataFrame and return a scan of the written data."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_date_partitions(
    df: DataFrame, path: str, date_col: str, start_date: date, end_date: date
) -> DataFrame:
    """Overwrite the partitions from ``start_date`` through ``end_date`` and return the full table.

    The table is partitioned by ``date_col``, and other dates are preserved. Dynamic partition
    overwrite skips dates in the range that no longer have rows, so those are emptied explicitly.
    """
    spark = df.sparkSession
    partition_dirs = [
        name
        for name in storage.children(spark, path)
        if name.startswith(f"{date_col}=")
    ]
    existing_dates = {
        date.fromisoformat(name.partition("=")[2]) for name in partition_dirs
    }
    stale_dates = {day for day in existing_dates if start_date <= day <= end_date}
    if stale_dates:
        df = storage.materialize(df, "days")
        stale_dates -= set(df.agg(collect_set(date_col)).first()[0])
    writer = (
        df.hint("rebalance", date_col).write.mode("overwrite").partitionBy(date_col)
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)
    for stale_date in stale_dates:
        df.drop(date_col).filter("false").write.mode("overwrite").parquet(
            f"{path}/{date_col}={stale_date}"
        )
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def repartition_small_scan(
    df: DataFrame, min_task_bytes: int = MIN_TASK_BYTES, like: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan of a few files across all cores before expensive per-row work.

    Parquet row groups are not splittable, so such input would leave most cores idle. Input with at
    least one file or row group per core is returned unchanged, so large tables are not shuffled.
    A stream has no input files yet, so its size is estimated from the batch scan ``like``.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    paths = storage.list_input_files(like or df)
    if len(paths) >= num_cores:
        return df
    total_bytes = sum(storage.size_bytes(spark, unquote(path)) for path in paths)
    num_tasks = min(num_cores, total_bytes // min_task_bytes)
    return (
        df.repartition(num_tasks)
        if num_tasks > max(len(paths), total_bytes // ROW_GROUP_BYTES)
        else df
    )


def read_csv(
    spark: SparkSession, path: str, schema: ColumnTypes, description: str
) -> DataFrame:
    """Read CSV files with a header; values that do not parse as their column type become null."""
    reader = spark.read.schema(to_ddl(schema)).options(**CSV_READ_OPTIONS)
    return nullify_non_finite(
        reader.csv(storage.require_path(spark, path, description)), schema
    )


def write_csv(df: DataFrame, path: str) -> str:
    """Overwrite ``path`` with RFC 4180 CSV; all strings round-trip unchanged."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return path


def export_csv(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Export an archived feed to CSV for jobs that read its native format, and return the path."""
    scratch_dir = storage.create_scratch_dir(spark, table_name)
    return write_csv(
        repartition_small_scan(read_table(spark, data_dir, table_name)),
        f"{scratch_dir}/csv",
    )


def read_delivery_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from delivered text files or from their ``.parquet`` archive.

    Lines are numbered from 1 by file name and position. Each task numbers the lines in its own
    file blocks, so a single large delivery is read in parallel without sorting its text.
    """
    if _is_archive(path):
        return repartition_small_scan(
            read_parquet(spark, path, schemas.DELIVERY_LINE_SCHEMA, "deliveries")
        )
    lines = spark.read.text(
        storage.require_path(spark, path, "deliveries"), lineSep="\n"
    ).select(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("read_no"),
        col("value").alias("line_text"),
    )
    lines = storage.materialize(lines, "lines")
    block_keys = ["file_path", "file_block_start"]
    block_sizes = lines.groupBy(*block_keys).agg(
        count("*").alias("size"), F.max("read_no").alias("last")
    )
    block_ends = with_running_aggregates(
        block_sizes, [], block_keys, {"end": running_sum(col("size"))}
    )
    return lines.join(block_ends, block_keys).selectExpr(
        "end - (last - read_no) AS line_no", "file_name", "line_text"
    )


def read_map_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read map service responses from a ``.parquet`` table or from files with one body each."""
    if _is_archive(path):
        return repartition_small_scan(
            read_parquet(spark, path, schemas.POI_RESPONSE_SCHEMA, "map answers")
        )
    responses = spark.read.text(
        storage.require_path(spark, path, "map answers"), wholetext=True
    )
    responses = responses.selectExpr(
        "_metadata.file_path",
        "_metadata.file_modification_time AS fetched_at",
        "200 AS http_status",
        "value AS body",
    )
    numbered_df = with_running_aggregates(
        responses, [], ["file_path"], {"response_no": row_position()}
    )
    return numbered_df.select(*schemas.POI_RESPONSE_SCHEMA)


def _is_archive(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")
