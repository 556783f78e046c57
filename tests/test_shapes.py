"""Tests for geometry encoding, decoding, measurements and spatial predicates."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql.functions import lit

from firegrid.functions.predicates import contains_point, intersects
from firegrid.functions.shapes import shape_from_wkt, shape_to_wkt
from firegrid.functions.wkb import SHAPE_TYPE, shape_to_wkb
from firegrid.operators.geometry import with_shape
from firegrid.schemas import FOOTPRINT_SCHEMA
from tests.support import brute_force
from tests.support.awkward_data import VALID_SHAPES, INVALID_SHAPES
from tests.support.rows import STEP, make_df, ring, spot, square, wkb, wkt

SHAPE_DDL = SHAPE_TYPE.simpleString()


def decode_footprint_rows(spark, rows: list[dict]) -> list:
    return (
        with_shape(make_df(spark, FOOTPRINT_SCHEMA, rows))
        .orderBy("footprint_id")
        .collect()
    )


def test_all_encodings_decode_to_same_shape(spark):
    shapes = VALID_SHAPES + INVALID_SHAPES
    rows = [
        {"geometry": wkb(s, byte_order, multi)}
        for byte_order in "<>"
        for multi in (0, 1)
        for s in shapes
    ]
    rows += [{"wkt": wkt(shape)} for shape in shapes]
    expected = VALID_SHAPES + [None] * len(INVALID_SHAPES)
    assert [row.shape for row in decode_footprint_rows(spark, rows)] == expected * 5


def test_with_shape_accepts_wkt_only_input(spark):
    wkt_df = spark.createDataFrame([(wkt(VALID_SHAPES[0]),), (None,)], "wkt string")
    assert [row.shape for row in with_shape(wkt_df).collect()] == [
        VALID_SHAPES[0],
        None,
    ]


def test_shape_round_trip_is_lossless(spark):
    extreme_shape = [
        [[(1e-7, -0.1), (1 / 3, 1e21), (-179.99999999999997, 5e-324), (1e-7, -0.1)]]
    ]
    shapes = [*VALID_SHAPES, extreme_shape]
    shapes_df = spark.createDataFrame(
        [(shape,) for shape in shapes], f"shape {SHAPE_DDL}"
    )
    round_trip_df = shapes_df.withColumn("text", shape_to_wkt()).select(
        shape_from_wkt("text"), shape_to_wkb("shape", lit(False))
    )
    assert round_trip_df.collect() == [(shape, wkb(shape)) for shape in shapes]


def test_corrupt_wkb_does_not_fail_batch_or_affect_valid_rows(spark):
    # The corrupt values are synthetic.
    shape = [[square(0, 0, 9), square(1, 1)], [square(20, 0)]]
    rng = random.Random(2)
    valid = wkb(shape)
    wrong_length = [valid[:length] for length in range(len(valid))] + [valid + b"\0"]
    corrupted = [
        valid[:i] + rng.randbytes(2) + valid[i + 2 :] for i in range(len(valid) - 2)
    ]
    rows = decode_footprint_rows(
        spark,
        [
            {"geometry": value}
            for bad in wrong_length + corrupted
            for value in (bad, valid)
        ],
    )
    assert all(row.shape == shape for row in rows[1::2])
    assert all(row.shape is None for row in rows[: 2 * len(wrong_length) : 2])


def test_centroids_and_areas(spark):
    cases = [
        ([[square(0, 0)]], (2, 2), 16),
        ([[square(0, 0)[::-1]]], (2, 2), 16),
        ([[square(0, 0, 6), square(0, 0, 2)]], (3.25, 3.25), 32),
        ([[square(0, 0, 1)[::-1]], [square(10, 0, 3)]], (10.4, 1.4), 10),
        ([[ring((0, 0), (2, 0), (8, 0))]], (4, 0), 0),
        ([[ring((3, 5), (3, 5), (3, 5))]], (3, 5), 0),
    ]
    rows = decode_footprint_rows(
        spark, [{"geometry": wkb(shape)} for shape, _, _ in cases]
    )
    for row, (_, centroid, area) in zip(rows, cases, strict=True):
        assert (row.centroid_lon, row.centroid_lat) == pytest.approx(
            spot(*centroid), abs=1e-12
        )
        assert row.area_deg2 == area * STEP**2
    assert rows[3].box == (*spot(0, 0), *spot(13, 3))


def test_intersects_matches_exact_arithmetic(spark):
    pairs = list(itertools.combinations(brute_force.random_shapes(70, reach=6), 2))
    result_df = spark.createDataFrame(pairs, f"a {SHAPE_DDL}, b {SHAPE_DDL}").select(
        intersects("a", "b")
    )
    expected = [brute_force.intersect(*pair) for pair in pairs]
    assert [hit for (hit,) in result_df.collect()] == expected
    assert 0.1 < sum(expected) / len(expected) < 0.9


def test_contains_point_excludes_boundaries_and_holes(spark):
    points = [spot(x / 2, y / 2) for x in range(-2, 12) for y in range(-2, 12)]
    cases = list(itertools.product(brute_force.random_shapes(24, reach=1), points))
    cases_df = spark.createDataFrame(
        cases, f"shape {SHAPE_DDL}, p struct<x: double, y: double>"
    )
    expected = [
        brute_force.covers(*case) and not brute_force.on_boundary(*case)
        for case in cases
    ]
    assert [
        hit
        for (hit,) in cases_df.select(contains_point("shape", "p.x", "p.y")).collect()
    ] == expected
