"""Skew-resistant running aggregates and as-of joins.

A window partitioned by key sorts all rows of a key in one task. This module samples the input to
find hot keys and range-partitions each into slices of similar size. Each slice runs its own window
and then combines the result with the aggregates of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    from_json,
    get,
    greatest,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from firegrid.operators.frames import union_all
from firegrid.sources.storage import materialize

SLICE_ROWS = 100_000
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 8


class _SliceBoundaries(NamedTuple):
    """A sorted constant array of boundary sort keys, its length, and whether a row's key is split."""

    rows: Column
    size: int
    divide_key: Column


class RunningAggregate(NamedTuple):
    """An input column, its aggregate function, and a function that merges two partial aggregates."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a cumulative sum up to and including the current row, ignoring nulls."""
    return RunningAggregate(value, F.sum, lambda a, b: coalesce(a + b, a, b))


def running_max(value: Column) -> RunningAggregate:
    """Define a cumulative maximum up to and including the current row, ignoring nulls."""
    return RunningAggregate(value, F.max, greatest)


def row_position() -> RunningAggregate:
    """Define a 1-based row number."""
    return running_sum(lit(1))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add running aggregates per key, sorted ascending by ``order_by``, which should have no ties.

    Eagerly counts the input, and samples it if it has more than ``slice_rows`` rows.
    """
    boundaries = _sample_slice_boundaries(df, keys, order_by, slice_rows)
    sliced = df.withColumn(
        "_slice",
        _slice_index(struct(*keys, *order_by), boundaries) if boundaries else lit(0),
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partials = sliced.withColumns(
        {
            name: agg.aggregate(agg.value).over(running_window)
            for name, agg in aggregates.items()
        }
    )
    if not boundaries:
        return partials.drop("_slice")

    # Only split keys are included, so the broadcast has at most two rows per boundary.
    key = struct(lit(0).alias("_any"), *keys).alias("_key")
    slice_window = Window.partitionBy("_key").orderBy("_slice")
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_aggregates = (
        sliced.filter(boundaries.divide_key)
        .groupBy(key, "_slice")
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        .withColumns(
            {
                name: agg.aggregate(name).over(preceding_window)
                for name, agg in aggregates.items()
            }
        )
        .select("_key", "_slice", struct(*aggregates).alias("_earlier"))
    )
    return (
        partials.select("*", key)
        .join(broadcast(prefix_aggregates), ["_key", "_slice"], "left")
        .select(
            *df.columns,
            *(
                agg.combine(col(f"_earlier.{name}"), col(name)).alias(name)
                for name, agg in aggregates.items()
            ),
        )
    )


def asof_join(
    probes: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    history_order: Sequence[str],
    sums: Sequence[str] = (),
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add a ``latest`` struct to each probe: its key's last history row at or before the probe time.

    ``history_order`` lists the history's time column followed by its tie-breakers. ``latest`` is
    null if no such row exists. For each history column in ``sums``, ``sum_<column>`` holds the
    cumulative sum as of the probe time. Both sides are computed once and materialized as a single
    timeline, so the cost is a sort regardless of how many probes and history rows a key has.
    """
    history_time = history_order[0]
    value_columns = [
        name for name in history.columns if name not in (*keys, *history_order)
    ]
    history_rows = history.dropna(subset=[*keys, history_time]).select(
        *keys,
        col(history_time).alias("_time"),
        lit(False).alias("_is_probe"),
        xxhash64(*history_order).alias("_tie"),
        struct(*history_order, *value_columns).alias("_known"),
    )
    probe_rows = probes.select(
        *keys,
        col(probe_time).alias("_time"),
        lit(True).alias("_is_probe"),
        xxhash64(*probes.columns).alias("_tie"),
        struct(*probes.columns).alias("_probe"),
    )
    aggregates = {"latest": running_max(col("_known"))}
    aggregates |= {f"sum_{name}": running_sum(col(f"_known.{name}")) for name in sums}
    timeline = materialize(union_all([history_rows, probe_rows]), "timeline")
    timeline = with_running_aggregates(
        timeline, keys, ["_time", "_is_probe", "_tie"], aggregates, slice_rows
    )
    return timeline.filter("_is_probe").select("_probe.*", *aggregates)


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], slice_rows: int
) -> _SliceBoundaries | None:
    """Sample up to roughly ``MAX_SLICES`` boundaries, or return None if no key needs splitting."""
    row_count = df.count()
    if row_count <= slice_rows:
        return None
    fraction = SAMPLES_PER_SLICE * min(1 / slice_rows, MAX_SLICES / row_count)
    sample = df.select(*keys, *order_by).sample(min(fraction, 1.0), seed=0)
    key_hash = xxhash64(lit(0), *keys)
    sort_key = struct(*keys, *order_by)
    boundaries_json, boundary_count, hot_key_hashes = (
        sample.withColumn(
            "_n", row_number().over(Window.partitionBy(key_hash).orderBy(*order_by))
        )
        .filter(col("_n") % SAMPLES_PER_SLICE == 0)
        .agg(to_json(collect_list(sort_key)), count("*"), collect_set(key_hash))
        .first()
    )
    if not boundary_count:
        return None
    boundaries = sort_array(
        from_json(lit(boundaries_json), f"array<{sample.schema.simpleString()}>")
    )
    return _SliceBoundaries(boundaries, boundary_count, key_hash.isin(hot_key_hashes))


def _slice_index(sort_key: Column, boundaries: _SliceBoundaries) -> Column:
    """Count the boundaries at or before the row using binary search; 0 if its key is not split."""

    def advance(index: Column, step: Column) -> Column:
        return index + when(
            get(boundaries.rows, index + step - 1) <= sort_key, step
        ).otherwise(0)

    steps = lit([2**bit for bit in reversed(range(boundaries.size.bit_length()))])
    return when(boundaries.divide_key, F.aggregate(steps, lit(0), advance)).otherwise(0)
