"""Helpers for identifying rows with null or duplicate ids and for creating literal DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from firegrid.operators.hot_keys import broadcast_if_small
from firegrid.sources.storage import materialize


def row_key(id_col: str, value: Column | str) -> Column:
    """Return a non-null ``row_key`` column that identifies rows by hashes of their id and value."""
    hashes = xxhash64(id_col).alias("id"), xxhash64(value).alias("value")
    return struct(*hashes).alias("row_key")


def row_number() -> Column:
    """Return a unique ``row_no`` column, which is stable only once the rows are materialized."""
    return monotonically_increasing_id().alias("row_no")


def with_row_key(docs: DataFrame, id_col: str, value: Column | str) -> DataFrame:
    """Add ``row_key`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(row_key(id_col, value), struct("*").alias("row"))


def semi_join_on_row_key(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Keep rows whose ``row_key`` is in ``lookup_df``, shuffling them only for a large key set."""
    keys = materialize(lookup_df.select("row_key").distinct(), "row-keys")
    return df.join(broadcast_if_small(keys), "row_key", "left_semi")


def create_literal_df(
    spark: SparkSession, rows: Iterable[NamedTuple], schema: str
) -> DataFrame:
    """Inline a few rows in the query plan so that reading them does not start a Python worker."""
    data = lit(json.dumps([row._asdict() for row in rows]))
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(data, f"array<struct<{schema}>>"))
    )
