"""Compare grid joins with brute-force results on data with skew, outliers and large geometries."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit, spark_partition_id

from firegrid.functions import zones
from firegrid.operators import spatial_join as grid_join
from firegrid.operators.geometry import (
    join_cones,
    join_within_distance,
    join_zones,
    readable_shapes,
    sum_in_zones,
)
from firegrid.operators.hot_keys import BROADCAST_BYTES
from firegrid.operators.nearest import nearest_join
from firegrid.operators.spatial_join import BLOCK_ROWS, spatial_join
from firegrid.schemas import FOOTPRINT_SCHEMA
from tests.support import brute_force
from tests.support.rows import STEP, make_df, spot, wkb

BOX_DDL = "struct<min_x: double, min_y: double, max_x: double, max_y: double>"
SHAPES = brute_force.random_shapes(120, reach=60)


def random_boxes(count: int, seed: int) -> list[tuple]:
    """Generate boxes of widely varying size, a third at the origin and some out of bounds."""
    rng, boxes = random.Random(seed), []
    for i in range(count):
        x, y = (rng.randint(-40, 40) / 64 for _ in "xy") if i % 3 else (0.0, 0.0)
        size = rng.choices([0, 1 / 64, 0.1, 2, 30, 500], [20, 60, 10, 3, 1, 1])[0]
        boxes.append((x, y, x + size, y + size))
    return [*boxes, (200.0, 95.0, 201.0, 96.0), (-180.0, -90.0, -180.0, -90.0)]


def footprints(spark):
    return readable_shapes(
        make_df(spark, FOOTPRINT_SCHEMA, [{"geometry": wkb(shape)} for shape in SHAPES])
    )


def find_intersecting_pairs(zone_shapes: list) -> list[tuple[int, int]]:
    return [
        (zone_id, footprint_id)
        for zone_id, zone_shape in enumerate(zone_shapes)
        for footprint_id, shape in enumerate(SHAPES, 1)
        if brute_force.intersect(zone_shape, shape)
    ]


@pytest.mark.parametrize(
    ("level", "block_rows"), [(15, BLOCK_ROWS), (15, 7), (8, 20), (0, BLOCK_ROWS)]
)
@pytest.mark.parametrize("broadcast_bytes", [0, 150_000, BROADCAST_BYTES])
def test_spatial_join_returns_each_intersecting_pair_once(
    spark, level, block_rows, broadcast_bytes
):
    a = random_boxes(300, seed=1)
    b = random_boxes(200, seed=2)
    left_df = spark.createDataFrame(enumerate([*a, None]), f"i long, a {BOX_DDL}")
    right_df = spark.createDataFrame(enumerate([*b, None]), f"j long, b {BOX_DDL}")
    pairs_df = spatial_join(
        left_df, right_df, "a", "b", level, (), block_rows, broadcast_bytes
    )
    assert sorted(pairs_df.select("i", "j").collect()) == [
        (i, j)
        for i, p in enumerate(a)
        for j, q in enumerate(b)
        if p[0] <= q[2] and q[0] <= p[2] and p[1] <= q[3] and q[1] <= p[3]
    ]


def test_skewed_cell_is_split_across_partitions(spark):
    skewed_df = spark.range(600).withColumn(
        "a", expr(f"CAST(struct(1, 1, 1, 1) AS {BOX_DDL})")
    )
    pairs_df = spatial_join(
        skewed_df, skewed_df.toDF("other", "b"), "a", "b", 15, block_rows=50
    )
    partition_sizes = [
        count for _, count in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 600 * 600
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_all_skewed_cells_are_split_regardless_of_count(spark):
    corner = "id % 1500 / 10, 1"
    skewed_df = spark.range(1500 * 24).withColumn(
        "a", expr(f"struct({corner}, {corner})").cast(BOX_DDL)
    )
    pairs_df = spatial_join(
        skewed_df, skewed_df.toDF("other", "b"), "a", "b", 15, block_rows=4
    )
    by_cell = pairs_df.selectExpr(
        "id % 1500 AS cell", "spark_partition_id() AS task"
    ).groupBy("cell")
    actual = by_cell.agg(F.count("*"), count_distinct("task") > 1).collect()
    assert sorted(actual) == [(cell, 24 * 24, True) for cell in range(1500)]


def test_cell_skewed_on_one_side_is_split(spark, monkeypatch):
    plans = []
    original_in_blocks = grid_join._in_blocks

    def spy_in_blocks(df, side, plan):
        plans.append(plan.drop("_group").collect())
        return original_in_blocks(df, side, plan)

    monkeypatch.setattr(grid_join, "_in_blocks", spy_in_blocks)
    corner = "least(id, 1), 1"
    skewed_df = spark.range(401).withColumn(
        "a", expr(f"struct({corner}, {corner})").cast(BOX_DDL)
    )
    pairs_df = spatial_join(
        skewed_df, skewed_df.filter("id = 0").toDF("j", "b"), "a", "b", 15, (), 50, 0
    )
    assert pairs_df.select("id", "j").collect() == [(0, 0)] and plans[0] == [(8, 1)]


@pytest.mark.parametrize(
    ("broadcast_bytes", "step"),
    [(0, "LeftSemi, BuildRight"), (BROADCAST_BYTES, "Inner, BuildLeft")],
)
def test_join_with_small_table_avoids_shuffling_large_table(
    spark, capsys, broadcast_bytes, step
):
    corner = "id % 1000 / 10, id div 1000 / 10"
    large_df = spark.range(200_000).withColumn(
        "a", expr(f"struct({corner}, {corner})").cast(BOX_DDL)
    )
    small_df = large_df.filter("id % 50000 = 7").toDF("few", "b")
    pairs_df = spatial_join(
        small_df, large_df, "b", "a", 15, broadcast_bytes=broadcast_bytes
    )
    assert sorted(pairs_df.select("few", "id").collect()) == [
        (n, n) for n in range(7, 200_000, 50_000)
    ]
    pairs_df.explain()
    assert step in capsys.readouterr().out


def test_join_cones_returns_intersecting_shapes(spark):
    rng = random.Random(3)
    speeds = [-10, -10, -9.9, -30, 4000, *(rng.uniform(-9, 5) for _ in range(40))]
    fires = [
        (
            *spot(rng.randint(-50, 50), rng.randint(-50, 50)),
            float(mph),
            rng.uniform(-360, 720),
        )
        for mph in speeds
    ] + [(*SHAPES[0][0][0][0], mph, 10.0) for mph in (-10.0, 0.0)]
    schema = "no long, lon double, lat double, mph double, deg double"
    cones_df = spark.createDataFrame(
        [(i, *fire) for i, fire in enumerate(fires)], schema
    )
    cones_df = cones_df.withColumn("cone", zones.wind_cone("lat", "lon", "mph", "deg"))
    pairs_df = join_cones(cones_df, footprints(spark)).select("no", "footprint_id")
    cone_shapes = [brute_force.cone(fire[:2], *fire[2:]) for fire in fires]
    assert sorted(pairs_df.collect()) == find_intersecting_pairs(cone_shapes)


def test_sum_in_zones_reuses_results_for_duplicate_cones(spark):
    lon, lat = spot(0, 50)
    cone = zones.wind_cone(lit(lat), lit(lon), lit(0.0), col("id") % 2 * 180.0)
    cones_df = spark.range(0, 180_000 * 999_983, 999_983).withColumn("cone", cone)
    measures = {"hits": lit(1), "piles": col("_pile")}
    sums_df = sum_in_zones(
        cones_df, "id", zones.cone_zone(), footprints(spark), measures
    )
    result_df = sums_df.groupBy(col("id") % 2, "hits").agg(
        F.count("*"), count_distinct("piles") <= 4
    )
    assert sorted(result_df.collect()) == [
        (
            parity,
            len(
                find_intersecting_pairs([brute_force.cone((lon, lat), 0, parity * 180)])
            ),
            90_000,
            True,
        )
        for parity in (0, 1)
    ]


def test_preaggregated_zone_sums_match_brute_force(spark):
    rng = random.Random(6)
    fires = [
        (
            *spot(rng.randint(-90, 90), rng.randint(0, 300)),
            rng.uniform(-8, 40),
            rng.gauss(0, 20),
        )
        for _ in range(60)
    ]
    schema = "no long, lon double, lat double, mph double, deg double"
    cones_df = spark.createDataFrame(
        [(i, *fire) for i, fire in enumerate(fires)], schema
    )
    cones_df = cones_df.select(
        "no", zones.wind_cone("lat", "lon", "mph", "deg").alias("cone")
    )
    measures = {"ids": col("footprint_id")}
    sums_df = sum_in_zones(
        cones_df,
        "no",
        zones.cone_zone(),
        footprints(spark),
        measures,
        counts=["footprint_id"],
        crowd=0,
    )
    expected_pairs = find_intersecting_pairs(
        [brute_force.cone(fire[:2], *fire[2:]) for fire in fires]
    )
    assert dict(sums_df.select("no", "ids").collect()) == {
        i: sum(footprint_id for zone_id, footprint_id in expected_pairs if zone_id == i)
        for i in range(60)
    }


def test_discs_are_polygons_not_circles(spark):
    discs = [
        (*spot(radius, 3), radius * STEP) for radius in (0.25, 7.3, 20.1, 300.7, 5000.2)
    ]
    discs.append((*spot(-4975, -490), 5000 * STEP))
    schema = "no long, lon double, lat double, radius double"
    discs_df = spark.createDataFrame(
        [(i, *disc) for i, disc in enumerate(discs)], schema
    )
    discs_df = discs_df.withColumn("disc", zones.disc("lon", "lat", col("radius")))
    pairs_df = join_zones(discs_df, zones.disc_zone(), footprints(spark)).select(
        "no", "footprint_id"
    )
    angles = [vertex % 32 * math.tau / 32 for vertex in range(33)]
    disc_shapes = [
        [[[(x + r * math.cos(a), y + r * math.sin(a)) for a in angles]]]
        for x, y, r in discs
    ]
    assert sorted(pairs_df.collect()) == find_intersecting_pairs(disc_shapes)


def test_distance_join_handles_antimeridian_and_pole(spark):
    rng = random.Random(4)
    points = [spot(rng.uniform(0, 400), rng.uniform(0, 400)) for _ in range(80)]
    points += [
        (rng.choice([-1, 1]) * rng.uniform(179.99, 180), 10.0) for _ in range(20)
    ]
    points += [(rng.uniform(-180, 180), rng.uniform(89.99, 90)) for _ in range(20)]
    points_df = spark.createDataFrame(
        [(i, i % 2, *p) for i, p in enumerate(points)], ["i", "kind", "x", "y"]
    )
    pairs_df = join_within_distance(
        points_df,
        points_df.toDF("j", "kind", "u", "v"),
        ("x", "y"),
        ("u", "v"),
        600,
        ["kind"],
    )
    assert sorted(pairs_df.select("i", "j").collect()) == [
        (i, j)
        for i, p in enumerate(points)
        for j, q in enumerate(points)
        if i % 2 == j % 2 and brute_force.great_circle_distance_m(p, q) <= 600
    ]


def test_nearest_join_finds_nearest_site_at_any_distance(spark):
    rng = random.Random(5)

    def make_random_points(count: int) -> list[tuple]:
        spreads = rng.choices([0, 3, 300, 30_000, 500_000], k=count)
        return [
            (i, *spot(rng.randint(-s, s), rng.randint(-s, s)))
            for i, s in enumerate(spreads)
        ]

    points = [*make_random_points(400), (400, 0.0, 0.0), (401, 180.0, -89.0)]
    sites = make_random_points(150)
    nearest_df = nearest_join(
        spark.createDataFrame(points, ["point", "x", "y"]),
        spark.createDataFrame(sites, ["site", "x", "y"]),
        "point",
        "site",
    )
    assert dict(nearest_df.select("point", "site").collect()) == {
        point_id: min(sites, key=lambda site: (site[1] - x) ** 2 + (site[2] - y) ** 2)[
            0
        ]
        for point_id, x, y in points
    }
