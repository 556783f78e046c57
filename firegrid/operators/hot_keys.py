"""Skew-resistant joins that use broadcasting or salting to spread hot keys across tasks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, octet_length, struct, to_json

from firegrid.sources.storage import materialize

SALT_BUCKETS = 64
BROADCAST_BYTES = 32 * 1024 * 1024


def with_key_aggregates(
    rows: DataFrame,
    key: str,
    member: str,
    totals: Mapping[str, Column],
    having: str = "true",
    how: str = "inner",
    store: bool = True,
) -> DataFrame:
    """Add per-``key`` aggregates to each row, avoiding the skew of a window function.

    The aggregates are materialized eagerly and broadcast if small enough. Otherwise, or if
    ``store`` is false, rows are salted by a hash of column ``member``, and each key's aggregates
    are replicated only to the salt buckets it uses. Null keys and keys whose aggregates fail
    ``having`` are unmatched. ``rows`` is read twice.
    """
    salted = _with_salt(rows, member)
    agg_exprs = [expr.alias(name) for name, expr in totals.items()]
    per_key = salted.groupBy(key).agg(_salt_bitmask(), *agg_exprs).filter(having)
    return _salted_join(salted, per_key, key, how, store)


def with_key_values(
    rows: DataFrame, key: str, member: str, values: DataFrame
) -> DataFrame:
    """Left-join ``values``, which may be large, handling skew as in :func:`with_key_aggregates`."""
    salted = _with_salt(rows, member)
    per_key = salted.groupBy(key).agg(_salt_bitmask()).join(values, key)
    return _salted_join(salted, per_key, key, "left", store=True)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    member: str,
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join ``rows`` to a much smaller, materialized lookup table when any join key may be hot.

    The table is broadcast if its measured size is at most ``broadcast_bytes``. Otherwise it is
    replicated to every salt bucket, and the rows are salted by a hash of column ``member``.
    """
    if _can_broadcast(lookup_df, broadcast_bytes):
        return rows.join(broadcast(lookup_df), list(keys), how)
    replicated = lookup_df.withColumn("_salt", explode(lit(list(range(SALT_BUCKETS)))))
    return (
        _with_salt(rows, member)
        .join(replicated.hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized table is small enough, else a sort-merge join."""
    return broadcast(df) if _can_broadcast(df, BROADCAST_BYTES) else df.hint("merge")


def row_bytes(*columns: str) -> Column:
    """Return the byte size of the columns as JSON, which unlike file size is uncompressed."""
    return octet_length(to_json(struct(*columns)))


def _can_broadcast(df: DataFrame, broadcast_bytes: int) -> bool:
    return (df.agg(F.sum(row_bytes("*"))).first()[0] or 0) <= broadcast_bytes


def _with_salt(rows: DataFrame, member: str) -> DataFrame:
    return rows.withColumn("_salt", F.hash(member).bitwiseAND(SALT_BUCKETS - 1))


def _salt_bitmask() -> Column:
    return F.expr("bit_or(shiftleft(1L, _salt))").alias("_salts")


def _salted_join(
    salted: DataFrame, per_key: DataFrame, key: str, how: str, store: bool
) -> DataFrame:
    if store and _can_broadcast(
        per_key := materialize(per_key, "key-totals"), BROADCAST_BYTES
    ):
        return salted.join(broadcast(per_key), key, how).drop("_salt", "_salts")
    used_salts = F.expr(
        f"filter(sequence(0, {SALT_BUCKETS - 1}), salt -> bit_get(_salts, salt) = 1)"
    )
    replicated = per_key.withColumn("_salt", explode(used_salts)).drop("_salts")
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")
