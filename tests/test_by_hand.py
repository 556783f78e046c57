"""Tests on small synthetic inputs with hand-calculated expected results."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from firegrid.operators import kmeans
from firegrid.operators.geometry import readable_shapes
from firegrid.plans import maintenance
from firegrid.plans.backtest import cone_forecast_backtest
from firegrid.plans.calibration import sensor_calibration_audit
from firegrid.plans.essential_buildings import label_footprints
from firegrid.plans.events import fire_message_decode
from firegrid.plans.footprint_merge import merge_deliveries
from firegrid.plans.hexagon_maps import hexagon_map_store
from firegrid.plans.sensors import count_distinct_activity
from firegrid.plans.snapping import snap_pois_to_footprints
from firegrid.schemas import FOOTPRINT_SCHEMA, MESSAGE_SCHEMA, TABLE_SCHEMAS
from firegrid.sources.alert_store import AlertArchive, AlertStore
from firegrid.sources.files import table_path
from firegrid.streaming import episodes, tiers
from firegrid.streaming.replay import replay_table
from firegrid.streaming.runtime import StreamSettings
from tests.support.rows import (
    STEP,
    at,
    facility,
    feature,
    fire,
    make_df,
    message,
    ring,
    make_hotspot_row,
    spot,
    square,
    weather,
    wkb,
    wkt,
    write_data_dir,
)

STEP_M = STEP * 6378137 * math.pi / 180


def make_poi(poi_id: str | None, east: float, north: float) -> dict:
    lon, lat = spot(east, north)
    return {"id": poi_id, "lon": lon, "lat": lat}


def test_zero_area_ring_centroid_is_independent_of_start_vertex_and_orientation(spark):
    vertices = [
        (-118.2001, 34.1001),
        (-118.1996, 34.1006),
        (-118.1997, 34.1002),
        (-118.2, 34.1005),
    ]
    rings = [
        [*points[start:], *points[: start + 1]]
        for points in (vertices, vertices[::-1])
        for start in range(4)
    ]
    shapes_df = readable_shapes(
        make_df(
            spark, FOOTPRINT_SCHEMA, [{"geometry": wkb([[coords]])} for coords in rings]
        )
    )
    # The edge midpoints are 2.5, 4.5, 2.5 and 0.5 east of the first vertex and 2.5, 3, 2.5 and 2
    # north of it, in units of 1e-4 degrees. The second and fourth edges have equal length.
    expected = pytest.approx((-118.19985, 34.10035, 0), abs=1e-12)
    assert (
        shapes_df.select("centroid_lon", "centroid_lat", "area_deg2").collect()
        == [expected] * 8
    )


def test_decode_accepts_duplicate_extra_keys_and_rejects_non_json_numbers(
    spark, tmp_path
):
    expected_ids = {
        '{"event_id":"true-1","x":1,"x":2}': "true-1",
        '{"event_id":"1.5","x":{"y":1,"y":2}}': "1.5",
        '{"event_id":true,"x":1,"x":2}': None,
        '{"event_id":{"y":1,"y":2}}': None,
        '{"event_id":"NaN","temperature":"NaN"}': "NaN",
        '{"event_id":"a","temperature":+INF}': None,
        '{"event_id":"a","x":NaN}': None,
    }
    data_dir = write_data_dir(
        tmp_path, fire_messages=[message(payload) for payload in expected_ids]
    )
    decoded = sorted(fire_message_decode(spark, data_dir).collect())
    assert [row.event_id for row in decoded] == list(expected_ids.values())
    assert [row.readable for row in decoded] == [True] * 5 + [False] * 2


@pytest.mark.parametrize("count", [50_000, 400_000])
def test_distinct_estimate_is_unaffected_by_duplicates_and_row_order(spark, count):
    fires_df = spark.range(count).select(
        col("id").cast("string").alias("event_id"),
        *(
            lit(value).alias(name)
            for name, value in fire().items()
            if name != "event_id"
        ),
    )
    (baseline,) = {row.events for row in count_distinct_activity(fires_df).collect()}
    actual = count_distinct_activity(fires_df.union(fires_df).repartition(5)).collect()
    assert {(row.readings, row.events, row.sensors) for row in actual} == {
        (2 * count, baseline, 1)
    }
    assert baseline == pytest.approx(count, rel=0.02)


def test_distinct_events_are_counted_exactly(spark):
    fires_df = spark.range(60_000).select(
        expr("string(nullif(id % 50001, 0))").alias("event_id"),
        *(
            lit(value).alias(name)
            for name, value in fire().items()
            if name != "event_id"
        ),
    )
    actual = {
        (row.readings, row.events, row.sensors)
        for row in count_distinct_activity(fires_df).collect()
    }
    assert actual == {(60_000, 50_000, 1)}


def test_kmeans_converges_or_raises(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "SUMMARY_CELLS", 8)
    points_df = spark.range(200).selectExpr(
        "pow(id / 100, 3) AS x", "0D AS y", "1 AS weight"
    )
    centres = kmeans.kmeans_centres(points_df, 3, 1e-9)[:, 0]
    xs = (np.arange(200) / 100) ** 3
    labels = np.abs(xs[:, None] - centres).argmin(axis=1)
    assert centres == pytest.approx(
        [xs[labels == i].mean() for i in range(3)], abs=1e-8
    )
    with pytest.raises(ArithmeticError):
        kmeans.kmeans_centres(points_df, 1, -1.0)


def test_later_backlog_updates_alert_despite_lower_message_number(spark, tmp_path):
    store = AlertStore(spark, str(tmp_path))
    for msg_no, temperature, action in (
        (900, 70, "insert"),
        (5, 95, "update"),
        (5, 95, "refresh"),
    ):
        alert = {
            "event_id": "e",
            "building_name": "Oak School",
            "temperature": temperature,
        }
        backlog_df = make_df(
            spark, MESSAGE_SCHEMA, [message(alert) | {"msg_no": msg_no}]
        )
        assert [
            row.action for row in maintenance.merge_alerts(backlog_df, store).collect()
        ] == [action]
        assert [row.temperature for row in store.read().collect()] == [temperature]


def test_duplicate_pois_get_unique_facility_ids(spark):
    inner_poi = make_poi("p", 2, 2)
    pois = [
        inner_poi,
        inner_poi,
        inner_poi,
        inner_poi | {"name": "School"},
        inner_poi | {"type": "School"},
    ]
    footprints_df = make_df(
        spark, FOOTPRINT_SCHEMA, [{"geometry": wkb([[square(0, 0)]])}]
    )
    facilities = label_footprints(
        footprints_df, make_df(spark, TABLE_SCHEMAS["pois"], pois)
    ).collect()
    assert len({row.facility_id for row in facilities}) == len(facilities) == 5


def test_fresh_start_does_not_double_count_episodes(spark, tmp_path):
    events = replay_table(
        spark, write_data_dir(tmp_path, fire_events=[fire()]), "fire_events"
    )
    output = f"{tmp_path}/episodes"
    settings = StreamSettings(f"{tmp_path}/progress", drain=True)
    episodes.start_fire_episodes(events, output, settings).awaitTermination()
    with pytest.raises(ValueError, match="count them again"):
        episodes.start_fire_episodes(events, output, replace(settings, fresh=True))
    episodes.start_fire_episodes(events, output, settings).awaitTermination()
    assert [
        row.readings for row in episodes.read_episodes(spark, output).collect()
    ] == [1]


def test_merge_deliveries_retires_overlapping_footprints(spark, tmp_path):
    bow_tie = ring((60, 0), (64, 4), (64, 0), (60, 4))
    collinear = ring((80, 0), (82, 2), (84, 4))
    stored_footprints = [
        {"geometry": wkb([[square(0, 0, 6)]])},
        {"wkt": wkt([[square(0, 0, 6)[::-1]]])},
        {"geometry": wkb([[square(20, 0, 6)]])},
        {"geometry": wkb([[square(40, 0), square(41, 1, 2)]], ">")},
        {"geometry": wkb([[bow_tie]])},
        {"geometry": wkb([[collinear]])},
        {"geometry": wkb([[square(100, 0)]])},
        {"geometry": b"junk"},
    ]
    diamond = ring((102, -1), (105, 2), (102, 5), (99, 2))
    delivered_rings = [
        square(2, 0, 6),
        square(23, 0, 6),
        square(40, 0),
        square(60, 0),
        collinear,
        diamond,
        diamond,
    ]
    lines = [
        {"file_name": "a", "line_text": f"{feature([[coords]])},"}
        for coords in delivered_rings
    ]
    data_dir = write_data_dir(
        tmp_path,
        footprints=stored_footprints,
        footprint_lines=[*lines, {"file_name": "a"}],
    )
    input_paths = table_path(data_dir, "footprints"), table_path(
        data_dir, "footprint_lines"
    )
    for _ in range(2):
        assert sorted(
            merge_deliveries(spark, *input_paths, f"{tmp_path}/merged").collect()
        ) == [
            ("delivered", 1, "replacing", 2, 1, 24 / 48),
            ("delivered", 2, "added", 0, None, None),
            ("delivered", 3, "replacing", 1, 4, 12 / 16),
            ("delivered", 4, "replacing", 1, 5, 8 / 16),
            ("delivered", 5, "added", 0, None, None),
            ("delivered", 6, "replacing", 1, 7, 14 / 20),
            ("delivered", 7, "replacing", 1, 7, 14 / 20),
            ("stored", 1, "retired", 1, 1, 24 / 48),
            ("stored", 2, "retired", 1, 1, 24 / 48),
            ("stored", 3, "kept", 0, None, None),
            ("stored", 4, "retired", 1, 3, 12 / 16),
            ("stored", 5, "retired", 1, 4, 8 / 16),
            ("stored", 6, "kept", 0, None, None),
            ("stored", 7, "retired", 2, 6, 14 / 20),
        ]
        assert (
            readable_shapes(spark.read.parquet(f"{tmp_path}/merged/footprints")).count()
            == 9
        )


def test_outside_pois_snap_to_nearest_footprint(spark, tmp_path):
    shape_with_hole = [[square(0, 0, 40), ring((4, 10), (36, 10), (36, 12), (4, 12))]]
    small_shape = [[square(0, 43)]]
    pois = [
        make_poi("in", 2, 2),
        make_poi("border", 20, 0),
        make_poi("hole", 20, 10.5),
        make_poi("far", 20, -5),
    ]
    pois += [
        make_poi(None, 2, 42),
        make_poi(None, 2, 42),
        make_poi("between", 2, 41.5),
        {"id": "nowhere"},
    ]
    footprints = [
        {"geometry": wkb(shape_with_hole)},
        {"wkt": wkt(small_shape)},
        {"geometry": wkb(small_shape)},
    ]
    snapped_df = snap_pois_to_footprints(
        spark, write_data_dir(tmp_path, pois=pois, footprints=footprints)
    )
    assert sorted(
        snapped_df.drop("lat", "lon").collect(), key=lambda row: row.id or ""
    ) == [
        (None, 3, pytest.approx(STEP_M), 2),
        ("between", 3, pytest.approx(1.5 * STEP_M), 1),
        ("border", 1, 0.0, 1),
        ("far", 0, None, None),
        ("hole", 1, pytest.approx(STEP_M / 2), 1),
    ]


def test_backtest_counts_downwind_and_upwind_detections(spark, tmp_path):
    # A 10 mph north wind produces a south-facing cone with sides of 147 steps.
    windy_fire = fire(wind_speed_mph=10.0, wind_direction_deg=0.0)
    fires = [
        windy_fire,
        windy_fire,
        windy_fire | {"event_id": "sim_1"},
        fire(),
        windy_fire | {"event_time": at(days=3)},
    ]
    positions = [
        (0, -100),
        (10, -50),
        (0, 100),
        (100, 0),
        (0, -140),
        (0, -150),
        (0, 0),
        (0, 0),
    ]
    hotspots = [make_hotspot_row(*position, acq_time="0100") for position in positions]
    hotspots += [
        make_hotspot_row(0, -20),
        make_hotspot_row(0, -20, acq_date="2026-08-11"),
    ]
    hotspots += [make_hotspot_row(0, -20, acq_date="2026-08-11", acq_time="0001")]
    data_dir = write_data_dir(tmp_path, fire_events=fires, hotspot_rows=hotspots)
    assert sorted(cone_forecast_backtest(spark, data_dir).collect()) == [
        (at().date(), 2, 2, 2 * 7, 2 * 4, 2 * 2, 4 / 7),
        (at(days=3).date(), 1, 0, 0, 0, 0, None),
    ]


def test_calibration_uses_nearest_complete_weather_and_exact_medians(spark, tmp_path):
    def make_response(minutes: float, fahrenheit: float, **fields) -> dict:
        row = weather(at(minutes=minutes), **fields)
        return row | {"body": row["body"].replace("90.5", str(fahrenheit))}

    def make_reading(sensor: int, minutes: float, temperature: float) -> dict:
        fields = {"sensor_id": f"sensor_{sensor}", "event_time": at(minutes=minutes)}
        return fire(is_fire=False, temperature=temperature, **fields)

    responses = [
        make_response(40, 68),
        make_response(0, 50),
        make_response(10, 212, mph=None),
    ]
    readings = [
        make_reading(1, 20, 11),
        make_reading(1, 21, 22),
        make_reading(1, 100, 24),
        make_reading(1, 9, -999),
    ]
    readings += [
        make_reading(1, 101, 0),
        make_reading(2, -60, 59),
        make_reading(3, 500, 20),
        fire(),
    ]
    data_dir = write_data_dir(
        tmp_path, fire_events=readings, weather_responses=responses
    )
    assert sorted(sensor_calibration_audit(spark, data_dir).collect()) == [
        ("sensor_1", 5, 4, "celsius", 1.5),
        ("sensor_2", 1, 1, "fahrenheit", 5.0),
        ("sensor_3", 1, 0, None, None),
    ]


def test_tiered_history_recovers_from_interrupted_retention(
    spark, tmp_path, monkeypatch
):
    def make_alert(name: str, temperature: float) -> dict:
        return {"event_id": "e", "building_name": name, "temperature": temperature}

    stored_alerts = [
        make_alert(name, 1) | {"ingestion_ts": at(days=-6.5)}
        for name in ("again", "saved", "gone")
    ]
    updates = [
        ("again", 2, 1.5),
        ("saved", 3, 0.5),
        ("overtaken", 4, 1.5),
        ("overtaken", 5, 0.5),
    ]
    messages = [
        message(make_alert(name, value), at(days=days)) for name, value, days in updates
    ]
    data_dir = write_data_dir(
        tmp_path / "data", alerts_live=stored_alerts, alert_messages=messages
    )
    tier_paths = (
        maintenance.create_scratch_store(spark, data_dir).path,
        f"{tmp_path}/archive",
    )
    job_args = (
        table_path(data_dir, "alert_messages"),
        *tier_paths,
        at().date(),
        at(days=1).date(),
    )
    settings = StreamSettings(f"{tmp_path}/progress")
    original_add = AlertArchive.add

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(AlertArchive, "add", lambda *args: original_add(*args) / 0)
        tiers.catch_up(spark, *job_args, settings)
    tiers.catch_up(spark, *job_args, settings)
    history_df = tiers.alert_history(spark, *tier_paths)
    assert sorted(
        history_df.select(
            "building_name", "temperature", "stored_in", "is_current"
        ).collect()
    ) == [
        ("again", 1, "2026_08_11", False),
        ("again", 2, "live", True),
        ("gone", 1, "2026_08_11", True),
        ("overtaken", 4, "live", True),
        ("saved", 3, "live", True),
    ]


def test_hexagon_store_covers_each_zoom_level_and_state_overview(spark, tmp_path):
    # Neighbouring hexagons are about 2.3 km apart, so 4,200 steps span 12 to 14 rings.
    shapes = [[[square(0, north)]] for north in (0, 0, 4200, 40_000)]
    lon, lat = spot(2, 2)
    city = {"city_name": "Home", "longitude": lon, "latitude": lat}
    data_dir = write_data_dir(
        tmp_path, facilities=[*map(facility, shapes), {}], cities=[city]
    )
    rows = hexagon_map_store(spark, data_dir).collect()
    assert sorted(
        (row.rings, row.facility_ids) for row in rows if row.map_view == "city"
    ) == [
        (10, [1, 2]),
        (15, [1, 2]),
        (15, [3]),
        (25, [1, 2]),
        (25, [3]),
    ]
    state_rows = [row for row in rows if row.map_view == "state"]
    assert sum(row.building_count for row in state_rows) == 4
    assert {
        (row.city_id, row.rings, row.facility_ids, row.h3_index[:2])
        for row in state_rows
    } == {(None, None, None, "84")}
