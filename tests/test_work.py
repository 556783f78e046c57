"""Check that jobs avoid unnecessary scans, decoding and writes, using metrics from all actions."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, expr, lit

from firegrid.functions.shapes import polygon_sql
from firegrid.functions.wkb import shape_to_wkb
from firegrid.plans import cities, hexagon_maps, response, weather
from firegrid.plans.essential_buildings import essential_buildings_build
from firegrid.plans.exposure import footprint_exposure
from firegrid.plans.footprint_quality import footprint_overlaps
from firegrid.plans.risk import risk_alerts
from firegrid.plans.scenarios import what_if_ignitions
from firegrid.schemas import (
    FACILITY_SCHEMA,
    FIRE_EVENT_SCHEMA,
    FOOTPRINT_SCHEMA,
    WEATHER_RESPONSE_SCHEMA,
)
from firegrid.sources.buildings import load_facility_table
from firegrid.sources.files import read_table, table_path
from firegrid.sources.keyed_table import KeyedTable
from firegrid.streaming import confirmation
from firegrid.streaming.live import load_tiled_facilities
from firegrid.streaming.weather_memory import WeatherCache
from tests.support import rows as made_up
from tests.support.executed import measured_work
from tests.support.rows import (
    HOME_LAT,
    HOME_LON,
    at,
    facility,
    fire,
    make_df,
    square,
    wkb,
)

WRITE_COMMAND = "InsertIntoHadoopFsRelationCommand"


def make_facility_grid(spark, count: int, lon: float, lat: float):
    """Generate `count` synthetic facilities in rows of 200, north-east of (lon, lat)."""
    x = f"{lon}D + id % 200 * 1e-3"
    y = f"{lat}D + (id DIV 200) * 1e-3"
    shape = expr(polygon_sql((x, y), (f"{x} + 1e-4", y), (x, f"{y} + 1e-4")))
    geometry = shape_to_wkb(shape, lit(False)).alias("geometry")
    return spark.range(count).select((col("id") + 1000).alias("facility_id"), geometry)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (essential_buildings_build, "footprints"),
        (footprint_exposure, "footprints"),
        (footprint_overlaps, "footprints"),
        (what_if_ignitions, "facilities"),
        (cities.viewport_facilities, "facilities"),
        (cities.city_view, "facilities"),
    ],
)
def test_shapes_are_decoded_at_most_once(spark, small_data, query, table):
    with measured_work(spark) as metrics:
        query(spark, small_data).collect()
    decoded_count = metrics.total("ArrowEvalPython", "_decode_and_measure")
    assert 0 < decoded_count <= read_table(spark, small_data, table).count()


def test_distant_facilities_do_not_increase_rows_scanned(spark, tmp_path):
    nearby_df = make_df(spark, FACILITY_SCHEMA, [facility([[square(-2, -30)]])])
    rows_read = []
    for count in (10_000, 80_000):
        distant_df = make_facility_grid(spark, count, HOME_LON + 1, HOME_LAT)
        nearby_df.unionByName(distant_df, allowMissingColumns=True).write.parquet(
            path := f"{tmp_path}/{count}"
        )
        tiled_facilities = load_tiled_facilities(spark, path)
        with measured_work(spark) as metrics:
            alerts = risk_alerts(
                make_df(spark, FIRE_EVENT_SCHEMA, [fire()]), tiled_facilities
            ).collect()
        assert [alert.facility_id for alert in alerts] == [1]
        rows_read.append(metrics.total("FileScan", "building_geom"))
    assert 0 < rows_read[1] <= rows_read[0] <= 1000


def test_city_view_prunes_other_cells_in_region(spark, tmp_path):
    partitioned_df = cities.write_partitioned_by_region(
        make_facility_grid(spark, 40_000, -117.0, 34.2), str(tmp_path)
    )
    riverside_df = cities.create_single_city_registry(spark, "34.0,-117.2")
    with measured_work(spark) as metrics:
        result_count = len(cities.scan_near(riverside_df, partitioned_df).collect())
    assert partitioned_df.select("region").distinct().count() == 1
    assert (
        0
        < result_count
        <= metrics.total("FileScan", "facility_id")
        <= result_count + 2000
    )


def test_viewport_query_performs_no_writes(spark, small_data):
    with measured_work(spark) as metrics:
        assert cities.viewport_facilities(spark, small_data).collect()
    assert not any(WRITE_COMMAND in step for step in metrics.steps)


def test_hexagon_maps_prune_partitions_and_columns(spark, sample_data, tmp_path):
    hexagon_path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError, match="table of hexagons not found"):
        hexagon_maps.load_overview(spark, hexagon_path)
    hexagon_maps.export_by_hexagon(
        spark, table_path(sample_data, "facilities"), hexagon_path
    )
    with measured_work(spark) as map_metrics:
        map_rows = hexagon_maps.load_map(spark, "Riverside", hexagon_path).collect()
    with measured_work(spark) as overview_metrics:
        overview_rows = hexagon_maps.load_overview(spark, hexagon_path).collect()

    facilities_df = load_facility_table(spark, sample_data)
    expected_df = hexagon_maps.load_facilities_within_rings(
        cities.create_single_city_registry(spark, "Riverside"), facilities_df, 10
    )
    assert map_rows and sorted(map_rows) == sorted(
        expected_df.drop("city_id", "rings").collect()
    )
    assert sorted(overview_rows) == sorted(
        hexagon_maps.compute_hexagon_density(facilities_df).collect()
    )
    partition_dirs = {f"h3_res7={int(row.h3_index, 16)}" for row in map_rows}
    files = [
        path
        for path in tmp_path.glob("table/*/*.parquet")
        if path.parent.name in partition_dirs
    ]
    assert map_metrics.total("FileScan", metric="number of files read") == len(files)
    assert not any(
        "geometry" in step or "Python" in step for step in overview_metrics.steps
    )
    assert not any(
        WRITE_COMMAND in step or "_decode" in step
        for step in map_metrics.steps + overview_metrics.steps
    )


def test_weather_bodies_are_read_once_and_never_shuffled_or_stored(spark, small_data):
    with measured_work(spark) as metrics:
        weather.enrich_fires_with_weather(spark, small_data).collect()
    response_count = read_table(spark, small_data, "weather_responses").count()
    assert 0 < metrics.total("FileScan", "body#") <= response_count
    operators_with_body = {step.split()[0] for step in metrics.steps if "body" in step}
    assert operators_with_body <= {"FileScan", "Project", "Generate"}


def test_weather_cache_loads_incrementally_and_reloads_for_earlier_times(
    spark, tmp_path
):
    def write_responses(*hours: int) -> str:
        responses = [
            made_up.weather(at(hours=hour), mph=hour, response_no=hour)
            for hour in hours
        ]
        return made_up.write_stream_input(
            tmp_path / "the weather",
            made_up.make_arrow_table(WEATHER_RESPONSE_SCHEMA, responses),
        )

    def read_since(hour: int) -> tuple[list[float], int]:
        with measured_work(spark) as metrics:
            responses = cache.answers_since(
                int(at(hours=hour).timestamp()) * 10**6
            ).collect()
        return sorted(row.wind_speed_mph for row in responses), metrics.total(
            "FileScan", "body#"
        )

    cache = WeatherCache(spark, write_responses(1, 2, 3, 8))
    assert read_since(4) == ([3, 8], 4)
    assert read_since(5) == ([3, 8], 0)
    write_responses(4, 9)
    assert read_since(6) == ([4, 8, 9], 2)
    assert read_since(2) == ([2, 3, 4, 8, 9], 6)


def test_late_report_does_not_scan_intervening_days(spark, tmp_path):
    history_table = KeyedTable(
        spark, str(tmp_path), confirmation.REPORT_SCHEMA, confirmation.REPORT_KEY
    )

    def make_reports(*days: int):
        rows = [
            {"moment": at(days=day), "by_satellite": True, "id": day} for day in days
        ]
        return make_df(spark, confirmation.REPORT_SCHEMA, rows)

    for day in range(6):
        history_table.upsert(make_reports(day), unique=True)
    with measured_work(spark) as metrics:
        actual = confirmation.filter_to_adjacent_periods(
            history_table.read(), make_reports(0, 5)
        ).collect()
    assert sorted(row.id for row in actual) == [0, 5]
    assert metrics.total("FileScan", "by_satellite") <= 3


def test_dense_block_far_from_fires_adds_no_spread_edges(spark, monkeypatch):
    original_hops_from_seeds = response.hops_from_seeds
    edge_counts = []

    def spy_hops_from_seeds(edges, seeds, max_hops):
        edge_counts.append(edges.count())
        return original_hops_from_seeds(edges, seeds, max_hops)

    monkeypatch.setattr(response, "hops_from_seeds", spy_hops_from_seeds)
    street = [square(0, 7 * house, 2) for house in range(30)]
    dense_block = [
        square(3000 + east, north, 2) for east in range(12) for north in range(12)
    ]
    for rings in (street, street + dense_block):
        footprints_df = make_df(
            spark, FOOTPRINT_SCHEMA, [{"geometry": wkb([[ring]])} for ring in rings]
        )
        spread_df = response.simulate_structure_spread(
            make_df(spark, FIRE_EVENT_SCHEMA, [fire()]), footprints_df, max_jumps=4
        )
        assert sorted(row.hops for row in spread_df.collect()) == [0, 0, 1, 2, 3, 4]
    assert edge_counts[0] == edge_counts[1] < 2 * len(street)
