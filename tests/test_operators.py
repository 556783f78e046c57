"""Test running aggregates, graphs, hulls, coverage, k-means and sampling against plain Python."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from firegrid.functions.zones import wind_cone
from firegrid.operators.coverage import covered_area_km2
from firegrid.operators.graphs import connected_components, hops_from_seeds
from firegrid.operators.hulls import convex_hulls
from firegrid.operators.kmeans import kmeans_centres
from firegrid.operators.linkage import MAX_COMPARISONS, linked_clusters
from firegrid.operators.running import (
    asof_join,
    row_position,
    running_max,
    running_sum,
    with_running_aggregates,
)
from firegrid.operators.sampling import exact_sample
from tests.support import brute_force
from tests.support.rows import at, spot


def groups(assignments) -> set[frozenset]:
    members = defaultdict(set)
    for member, label in assignments:
        members[label].add(member)
    return set(map(frozenset, members.values()))


def make_skewed_df(spark):
    return spark.range(3000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 5 = 0 THEN NULL ELSE string(id % 97) END AS key",
        "timestamp_micros(id * 7919 % 3001 * 400) AS moment",
        "if(id % 7 = 0, NULL, id * 31 % 1009) AS value",
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_running_aggregates_match_window_functions(spark, keys):
    df, value = make_skewed_df(spark), col("value")
    aggregates = {
        "n": row_position(),
        "total": running_sum(value),
        "top": running_max(value),
    }
    window = Window.partitionBy(*keys).orderBy("moment")
    expected_df = df.select(
        "*", *(agg.over(window) for agg in (count("*"), F.sum(value), F.max(value)))
    )
    actual_df = with_running_aggregates(df, keys, ["moment"], aggregates, slice_rows=50)
    assert (
        actual_df.orderBy("moment").collect() == expected_df.orderBy("moment").collect()
    )
    assert "_earlier" in actual_df._jdf.queryExecution().analyzed().toString()


def test_asof_join_returns_latest_row_at_or_before_probe_time(spark):
    rng = random.Random(1)
    history = [
        (rng.choice([0, 0, 1, None]), rng.randrange(5, 40), i) for i in range(300)
    ]
    probes = [
        (i, rng.choice([0, 0, 1, 2, None]), rng.choice([None, *range(45)]))
        for i in range(300)
    ]
    joined = asof_join(
        spark.createDataFrame(probes, "probe long, key long, asked long"),
        spark.createDataFrame(history, "key long, time long, no long"),
        keys=["key"],
        probe_time="asked",
        history_order=["time", "no"],
        sums=["no"],
        slice_rows=20,
    ).collect()
    assert len(joined) == len(probes)
    for row in joined:
        is_valid = None not in (row.key, row.asked)
        matches = [
            record[1:]
            for record in history
            if is_valid and record[0] == row.key and record[1] <= row.asked
        ]
        assert row.latest == max(matches, default=None)
        assert (row.sum_no or 0) == sum(i for _, i in matches)


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [*itertools.pairwise(range(400)), *((-1, -node) for node in range(1, 200))]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(220)
    ]
    actual_df = connected_components(
        spark.createDataFrame(edges, "src long, dst long"), edges_per_chunk=64
    )
    assert groups(actual_df.collect()) == brute_force.components(
        itertools.chain(*edges), edges
    )


@pytest.mark.parametrize("max_hops", [0, 3, 9])
def test_hops_use_shortest_path_and_break_ties_by_lowest_seed(spark, max_hops):
    rng = random.Random(3)
    edges = [(a, a + rng.randint(1, 4)) for a in range(200) for _ in range(2)]
    edges += [(b, a) for a, b in edges]
    visited = {seed: (0, seed) for seed in (150, 20, 26, 999)}
    actual_df = hops_from_seeds(
        spark.createDataFrame(edges, "src long, dst long"),
        spark.createDataFrame(
            [(seed, seed) for seed in visited], "node long, seed long"
        ),
        max_hops,
    )
    for hop in range(1, max_hops + 1):
        frontier = [
            (b, visited[a][1]) for a, b in edges if a in visited and b not in visited
        ]
        visited |= {node: (hop, seed) for node, seed in sorted(frontier, reverse=True)}
    assert sorted(actual_df.collect()) == sorted(
        (node, *hop_and_seed) for node, hop_and_seed in visited.items()
    )


@pytest.mark.parametrize("max_comparisons", [MAX_COMPARISONS, 4])
def test_linked_clusters_match_pairwise_brute_force(spark, max_comparisons):
    rng = random.Random(4)
    centres = [
        (rng.uniform(0, 1500), rng.uniform(0, 1500), rng.choice([0, 24, 49]))
        for _ in range(60)
    ]
    points = [
        (spot(rng.gauss(x, 15), rng.gauss(y, 15)), hours)
        for x, y, hours in centres
        for _ in range(8)
    ]
    points += [
        ((179.999, 0.0), 0),
        ((-179.999, 0.0), 24),
        ((0.0, 89.998), 0),
        ((170.0, 89.998), 0),
    ]
    rows = [(i, *coords, at(hours=hours)) for i, (coords, hours) in enumerate(points)]
    points_df = spark.createDataFrame(rows, ["id", "longitude", "latitude", "moment"])
    actual_df = linked_clusters(points_df, 750, 24 * 3600, max_comparisons).select(
        "id", "cluster"
    )
    edges = [
        (i, j)
        for (i, (p, s)), (j, (q, t)) in itertools.combinations(enumerate(points), 2)
        if abs(s - t) <= 24 and brute_force.great_circle_distance_m(p, q) <= 750
    ]
    assert groups(actual_df.collect()) == brute_force.components(
        range(len(points)), edges
    )


def test_convex_hulls_of_random_collinear_and_identical_points(spark):
    rng = random.Random(5)
    point_sets = {
        "cloud": [
            (float(rng.randint(0, 30)), float(rng.randint(0, 30))) for _ in range(300)
        ],
        "line": [(float(x), 2.0 * x) for x in range(50)],
        "spot": [(1.0, 1.0)] * 30,
    }
    rows = [
        (name, len(points), *point)
        for name, points in point_sets.items()
        for point in points
    ]
    actual_df = convex_hulls(
        spark.createDataFrame(rows, ["name", "n", "x", "y"]), "name", "n", per_part=10
    )
    hulls = {row.name: list(map(tuple, row.corners)) for row in actual_df.collect()}
    assert (hulls["line"], hulls["spot"]) == ([(0, 0), (49, 98)], [(1, 1)])
    edges = list(itertools.pairwise(hulls["cloud"] + hulls["cloud"][:1]))
    assert set(hulls["cloud"]) <= set(point_sets["cloud"])
    assert all(
        brute_force.turn(*edge, point) >= 0
        for edge in edges
        for point in point_sets["cloud"]
    )


def test_covered_area_counts_overlaps_once(spark):
    def cone_area_km2(mph: float) -> float:
        return (0.5 + 0.05 * mph) ** 2 * math.sqrt(3) / 4

    disjoint_fires = [(-118 + step / 100, 34, 0, 0) for step in range(300)]
    cases = {
        "copies": ([(-118, 34, 0, 0)] * 50, cone_area_km2(0)),
        "nested": ([(-118, 34, mph, 77) for mph in range(30)], cone_area_km2(29)),
        "hexagon": (
            [(0, 0, 10, deg) for deg in range(0, 720, 60)],
            6 * cone_area_km2(10),
        ),
        "tiny": ([(20, -60, -9.9, 5)], cone_area_km2(-9.9)),
        "polar": ([(180, 89.5, 3, 90)], cone_area_km2(3)),
        "storm and calm": (
            [*disjoint_fires, (-119, 36, 110, 0)],
            300 * cone_area_km2(0) + cone_area_km2(110),
        ),
    }
    rows = [
        (name, *map(float, fire))
        for name, (fires, _) in cases.items()
        for fire in fires
    ]
    fires_df = spark.createDataFrame(
        [*rows, ("spot", 1.0, 1.0, -10.0, 0.0)], ["name", "x", "y", "mph", "deg"]
    )
    actual_df = covered_area_km2(
        fires_df.withColumn("cone", wind_cone("y", "x", "mph", "deg")), "name"
    )
    expected = {name: area for name, (_, area) in cases.items()}
    assert dict(actual_df.collect()) == pytest.approx(expected, rel=0.015)


def test_kmeans_finds_small_distant_clusters_regardless_of_partitioning(spark):
    rng = random.Random(6)
    clusters = [
        (-123.0, 41.0, 5),
        (-120.0, 36.0, 900),
        (-119.0, 36.0, 900),
        (-115.0, 33.0, 3),
    ]
    rows = [
        (rng.gauss(x, 0.01), rng.gauss(y, 0.01), 1)
        for x, y, size in clusters
        for _ in range(size)
    ]
    points_df = spark.createDataFrame(rows, "x double, y double, weight long")
    single_partition_centres, multi_partition_centres = (
        kmeans_centres(points_df.repartition(n), 4, 0.001) for n in (1, 7)
    )
    assert (single_partition_centres == multi_partition_centres).all()
    assert single_partition_centres == pytest.approx(
        np.array(clusters)[:, :2], abs=0.02
    )


def test_sample_has_exact_size_and_is_uniform_and_deterministic(spark):
    def sample_ids(df, seed: int = 0) -> set[int]:
        sample_df = exact_sample(
            df,
            "id",
            1000,
            seed,
            lambda candidates_df: candidates_df.filter("id % 10 = 0"),
        )
        return {row.id for row in sample_df.collect()}

    ids = sample_ids(spark.range(100_000))
    assert len(ids) == 1000 and all(row_id % 10 == 0 for row_id in ids)
    assert sum(row_id < 30_000 for row_id in ids) == pytest.approx(300, abs=50)
    assert (
        ids
        == sample_ids(spark.range(100_000).repartition(5))
        != sample_ids(spark.range(100_000), seed=1)
    )
    assert sample_ids(spark.range(50)) == {0, 10, 20, 30, 40}
