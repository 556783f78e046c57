"""Test join correctness and distribution across tasks when one key holds a third of the rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import count, spark_partition_id

from firegrid.operators import hot_keys
from firegrid.operators.frames import repeat_rows
from firegrid.operators.hot_keys import (
    lookup_join,
    with_key_aggregates,
    with_key_values,
)
from firegrid.sources.sorted_table import build_range_filter

KEYS = [0 if row_id % 3 == 0 else row_id // 4 + 1 for row_id in range(3000)]
KEY_COUNTS = Counter(KEYS)
JOINS = {
    "totals": lambda df, counts_df: with_key_aggregates(
        df, "key", "id", {"count": count("*")}
    ),
    "values": lambda df, counts_df: with_key_values(df, "key", "id", counts_df),
    "lookup": lambda df, counts_df: lookup_join(
        df, counts_df, ["key"], "id", broadcast_bytes=hot_keys.BROADCAST_BYTES
    ),
}


@pytest.mark.parametrize("join", JOINS)
@pytest.mark.parametrize("broadcast_bytes", [99, hot_keys.BROADCAST_BYTES])
def test_hot_key_is_distributed_across_partitions(
    spark, monkeypatch, join, broadcast_bytes
):
    monkeypatch.setattr(hot_keys, "BROADCAST_BYTES", broadcast_bytes)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(0, 3000, 1, 4).selectExpr(
        "id", "if(id % 3 = 0, 0, id DIV 4 + 1) AS key"
    )
    joined_df = JOINS[join](df, df.groupBy("key").count()).withColumn(
        "task", spark_partition_id()
    )
    actual = sorted(joined_df.select("id", "key", "count", "task").collect())
    assert [row[:3] for row in actual] == [
        (row_id, key, KEY_COUNTS[key]) for row_id, key in enumerate(KEYS)
    ]
    assert (
        max(Counter(row.task for row in actual if row.key == 0).values())
        < KEY_COUNTS[0] / 2
    )


def test_repeated_rows_are_numbered_across_blocks(spark):
    repeated_df = repeat_rows(
        spark.range(1, 8, 3).selectExpr("id", "id AS n"), "n", "no", block=3
    )
    assert sorted(repeated_df.collect()) == [
        (n, i) for n in (1, 4, 7) for i in range(n)
    ]


@pytest.mark.parametrize(
    ("most", "passing"),
    [(9, [1, 2, 3, 4, 7, 20]), (2, [*range(1, 8), 20]), (1, [*range(1, 21)])],
)
def test_range_filter_merges_closest_ranges_to_fit_max_ranges(spark, most, passing):
    predicate = build_range_filter(
        "id", [(20, 20), (1, 4), (2, 3), (7, 7)], max_ranges=most
    )
    assert [row.id for row in spark.range(30).filter(predicate).collect()] == passing
