"""General-purpose DataFrame utilities."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, struct

from firegrid.schemas import ColumnTypes


def empty_dataframe(spark: SparkSession, schema: ColumnTypes) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` to memory or disk until the context exits; lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def compute_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but avoid re-evaluating an expensive value in later filters or joins.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    repeat payload parsing or shape decoding for every predicate. Filters on a generated column are
    not pushed below the generator, while filters on other columns still reach the scan.
    """
    return df.withColumn(name, explode(array(value)))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Like ``where``, but block predicate pushdown for a condition with higher-order functions.

    Spark disables code generation for any operator containing such a function. Isolating the filter
    preserves codegen for the preceding join or cheap filter, so only their output rows are
    evaluated in interpreted mode.
    """
    barrier_df = compute_once(df, "_fence", lit(False))
    return barrier_df.filter(col("_fence") | condition).drop("_fence")


def repeat_rows(
    df: DataFrame, count_col: str, index_col: str, block: int = 10_000
) -> DataFrame:
    """Repeat each row ``count_col`` times, with a zero-based index in ``index_col``.

    Indices are generated in chunks of ``block`` to bound the array size.
    """
    starts = expr(f"explode(sequence(0, {count_col} - 1, {block}))")
    indices = expr(
        f"explode(sequence({index_col}, least({index_col} + {block}, {count_col}) - 1))"
    )
    return (
        df.withColumn(index_col, starts).withColumn(index_col, indices).drop(count_col)
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by`` with nulls first."""
    return _one_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by`` with nulls first."""
    return _one_per_key(df, keys, order_by, F.max)


def _one_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_fn
) -> DataFrame:
    """Deduplicate by key with an aggregate, which unlike a window reduces hot keys pre-shuffle.

    The remaining columns break ties, so the result is deterministic across task retries.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    deduped = df.groupBy(*keys).agg(
        agg_fn(struct(*order_by, *other_cols)).alias("_row")
    )
    return deduped.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def totals_per_key(keys_df: DataFrame, amounts_df: DataFrame) -> DataFrame:
    """Sum the non-key columns of ``amounts_df`` for each key in ``keys_df``, defaulting to 0.

    Uses a union and a single aggregation to avoid an outer join.
    """
    sums = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in amounts_df.columns
        if name not in keys_df.columns
    ]
    return union_all([amounts_df, keys_df]).groupBy(*keys_df.columns).agg(*sums)
