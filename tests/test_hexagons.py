"""Test hexagon IDs against published H3 examples and the grid's structural invariants."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from firegrid.functions.grid import cell_to_hex
from firegrid.functions.hexagons import point_to_hexagon, hexagon_parent
from firegrid.plans import hexagon_maps
from firegrid.plans.hexagon_maps import explode_hexagon_disks

# Latitude, longitude and H3 ID, by resolution.
KNOWN_IDS = {
    0: [(0.0, 0.0, "8075fffffffffff"), (-90.0, 0.0, "80f3fffffffffff")],
    2: [(45.0, 40.0, "822d57fffffffff"), (20.0, 123.0, "824b9ffffffffff")],
    7: [
        (37.3615593, -122.0553238, "87283472bffffff"),
        (51.5074, -0.1278, "87195da49ffffff"),
        (35.6812, 139.7671, "872f5a32dffffff"),
        (-33.8688, 151.2093, "87be0e35cffffff"),
        (-23.5505, -46.6333, "87a8100c0ffffff"),
    ],
    8: [(52.516262, 13.377704, "881f1d4887fffff")],
    9: [
        (37.7752702151959, -122.418307270836, "8928308280fffff"),
        (0.0, 0.0, "89754e64993ffff"),
    ],
    10: [(40.689167, -74.044444, "8a2a1072b59ffff")],
    15: [(90.0, 0.0, "8f0326233ab0399"), (-90.0, 0.0, "8ff29380e0d0cc4")],
}
PENTAGON_BASE_CELLS = {4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117}


def make_global_points_df(spark, num_points: int):
    """Return a DataFrame of points evenly distributed over the globe."""
    return spark.range(num_points).selectExpr(
        f"degrees(asin((2 * id + 1) / {num_points} - 1)) AS lat",
        "pmod(id * 137.50776405D, 360) - 180 AS lon",
    )


@pytest.mark.parametrize("resolution", KNOWN_IDS)
def test_hexagon_ids_match_h3_reference(spark, resolution):
    points_df = spark.createDataFrame(
        KNOWN_IDS[resolution], "lat double, lon double, known string"
    )
    ids_df = points_df.select(
        "known", cell_to_hex(point_to_hexagon("lon", "lat", resolution))
    )
    expected, actual = zip(*ids_df.collect())
    assert actual == expected


def test_parent_and_ring_match_h3_reference(spark):
    point_df = spark.createDataFrame(
        [(37.7752702151959, -122.418307270836)], "lat double, lon double"
    )
    disk_df = explode_hexagon_disks(point_df, "lon", "lat", rings=1, resolution=9)
    parents = dict(
        disk_df.select(
            *map(cell_to_hex, ["hexagon", hexagon_parent("hexagon", 5)])
        ).collect()
    )
    assert set(parents) == {
        f"892830828{digits}ffff" for digits in "0f 0b 73 77 3b 07 03".split()
    }
    assert set(parents.values()) == {"85283083fffffff"}


def test_null_or_nan_coordinate_returns_null_hexagon(spark):
    points_df = spark.createDataFrame(
        [(None, 1.0), (math.nan, 1.0)], "lat double, lon double"
    )
    assert points_df.select(point_to_hexagon("lon", "lat", 7)).collect() == [
        (None,),
        (None,),
    ]


@pytest.mark.parametrize("resolution", [1, 2])
def test_cells_tile_globe_with_symmetric_adjacency(spark, resolution):
    cells_df = make_global_points_df(spark, 60_000).withColumn(
        "centre", point_to_hexagon("lon", "lat", resolution)
    )
    cells_df = cells_df.dropDuplicates(["centre"])
    neighbours = defaultdict(set)
    for row in explode_hexagon_disks(cells_df, "lon", "lat", 1, resolution).collect():
        neighbours[row.centre] |= {row.hexagon} - {row.centre}

    assert Counter(map(len, neighbours.values())) == {
        6: 120 * 7**resolution - 10,
        5: 12,
    }
    assert all(
        cell in neighbours[other] for cell, ring in neighbours.items() for other in ring
    )
    pentagons = {
        cell >> 45 & 127 for cell, ring in neighbours.items() if len(ring) == 5
    }
    assert pentagons == PENTAGON_BASE_CELLS


def test_large_disks_are_complete_across_icosahedron_faces(spark):
    disks_df = explode_hexagon_disks(
        make_global_points_df(spark, 300), "lon", "lat", rings=6, resolution=5
    )
    assert {size for _, size in disks_df.groupBy("lat").count().collect()} == {
        1 + 3 * 6 * 7
    }


def test_cell_index_density_overview_and_city_view_are_consistent(spark, sample_data):
    index = {
        row.facility_id: row
        for row in hexagon_maps.hexagon_cell_index(spark, sample_data).collect()
    }
    overview = dict(hexagon_maps.hexagon_density_overview(spark, sample_data).collect())
    assert overview == Counter(row.h3_res4_hex for row in index.values())
    assert all(len(row.neighbours) == 6 for row in index.values())
    assert all(int(row.h3_res7_hex, 16) == row.h3_res7 for row in index.values())

    view = {
        tuple(row[:2])
        for row in hexagon_maps.city_hexagon_view(spark, sample_data).collect()
    }
    assert view
    for city in spark.read.parquet(f"{sample_data}/cities.parquet").collect():
        for row in index.values():
            east_offset = (row.centroid_lon - city.longitude) * math.cos(
                math.radians(city.latitude)
            )
            distance_km = 111.3 * math.hypot(
                east_offset, row.centroid_lat - city.latitude
            )
            assert (
                distance_km < 29
                if (city.city_id, row.facility_id) in view
                else distance_km > 19
            )
