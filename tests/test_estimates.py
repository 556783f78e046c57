"""Test queries that have no exact reference SQL against brute-force results and error bounds."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from firegrid.operators.geometry import readable_shapes
from firegrid.plans import (
    complexes,
    exposure,
    footprints,
    monitoring,
    response,
    scenarios,
    sensors,
)
from firegrid.plans.alerts import load_alerts
from firegrid.plans.events import fires_in
from firegrid.plans.hotspots import FEED_REGION, detections, load_hotspots
from firegrid.sources.buildings import load_facility_table, load_footprint_table
from tests.support import brute_force
from tests.support.compare import records, run_reference_query
from tests.support.rows import facility, fire, spot, square, write_data_dir


def parse_wkt_points(wkt: str) -> list[tuple[float, float]]:
    return [(float(x), float(y)) for x, y in re.findall(r"([-\d.E]+) ([-\d.E]+)", wkt)]


def build_expected_cone(event: dict):
    apex = event["longitude"], event["latitude"]
    return brute_force.cone(
        apex, event["wind_speed_mph"] or 0, event["wind_direction_deg"] or 0
    )


@pytest.fixture(scope="module")
def timed_fires(spark, sample_data) -> list[dict]:
    return records(fires_in(spark, sample_data).filter("event_time IS NOT NULL"))


def test_daily_risk_area_matches_scanline_estimate(spark, sample_data, timed_fires):
    step_deg, spans = 1e-4, defaultdict(list)
    for event in timed_fires:
        crossings = defaultdict(list)
        for (x1, y1), (x2, y2) in brute_force.edges(build_expected_cone(event)):
            for line in range(
                math.ceil(min(y1, y2) / step_deg), math.ceil(max(y1, y2) / step_deg)
            ):
                crossings[line].append(
                    x1 + (x2 - x1) * (line * step_deg - y1) / (y2 - y1)
                )
        for line, xs in crossings.items():
            spans[event["event_time"].date(), line].append((min(xs), max(xs)))
    expected = defaultdict(float)
    for (day, line), intervals in spans.items():
        max_east = -math.inf
        for west, east in sorted(intervals):
            added_width = max(0, east - max(west, max_east))
            max_east = max(max_east, east)
            expected[day] += (
                added_width * step_deg * 12392 * math.cos(math.radians(line * step_deg))
            )

    actual = exposure.risk_zone_area(spark, sample_data).collect()
    assert {row.day: row.area_km2 for row in actual} == pytest.approx(
        expected, rel=0.01
    )
    assert sum(row.fires for row in actual) == len(timed_fires)


def test_approx_distinct_counts_are_within_tolerance(spark, sample_data, timed_fires):
    events_by_cell = defaultdict(list)
    for event in timed_fires:
        x = (event["longitude"] + 180) * 1024 // 360
        y = (event["latitude"] + 90) * 1024 // 360
        for period in ("all", str(event["event_time"].date())):
            events_by_cell[period, x, y].append(event)
    actual = sensors.count_distinct_fire_events(spark, sample_data).collect()
    assert {row[:3]: row.readings for row in actual} == {
        key: len(rows) for key, rows in events_by_cell.items()
    }
    for row in actual:
        for estimate, column in ((row.events, "event_id"), (row.sensors, "sensor_id")):
            exact = len({event[column] for event in events_by_cell[row[:3]]} - {None})
            assert estimate == pytest.approx(exact, rel=0.03)


def test_latency_percentiles_are_within_rank_tolerance(spark, sample_data):
    latencies = defaultdict(list)
    for alert in records(load_alerts(spark, sample_data).dropna(subset="event_time")):
        start, end = (
            np.datetime64(alert[name], "ms") for name in ("event_time", "ingestion_ts")
        )
        source = "sim" if re.match("sim.|stress.test.", alert["event_id"]) else "live"
        latencies[alert["ingestion_ts"].date(), source].append(
            (end - start).astype(int) / 1000
        )
    actual = monitoring.latency_percentiles(spark, sample_data).collect()
    assert len(actual) == len(latencies)
    for row in actual:
        ordered = sorted(latencies[row.day, row.source])
        assert (row.alerts, row.max_s) == (len(ordered), ordered[-1])
        for percent in (50, 95, 99):
            rank = len(ordered) * percent / 100
            assert (
                row[f"p{percent}_s"]
                in ordered[max(math.ceil(rank) - 2, 0) : int(rank) + 1]
            )


def test_staging_sites_are_cluster_centroids(spark, sample_data):
    fires_df = fires_in(spark, sample_data).filter(FEED_REGION.holds())
    points = np.array(fires_df.select("longitude", "latitude").collect())
    rows = (
        response.staging_site_centres(spark, sample_data).orderBy("site_no").collect()
    )
    sites = [(row.longitude, row.latitude) for row in rows]
    assert [row.site_no for row in rows] == list(range(1, 9)) and sites == sorted(sites)
    costs = ((points[:, None] - sites) ** 2).sum(axis=2)
    for index, row in enumerate(rows):
        mask = costs.argmin(axis=1) == index
        assert (row.fires, row.cost) == pytest.approx(
            (mask.sum(), costs[mask, index].sum())
        )
        assert (
            math.dist(points[mask].mean(axis=0), sites[index])
            <= response.STAGING_TOLERANCE_DEG
        )


def test_small_input_gets_one_staging_site_per_location(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path, fire_events=[fire(), fire(), fire(0.01), fire(latitude=50.0)]
    )
    sites = sorted(response.staging_site_centres(spark, data_dir).collect())
    assert sites == [(1, *spot(0, 0), 2, 0), (2, *spot(0.01, 0), 1, 0)]


def test_map_sample_has_complete_geometries_and_view_centre(spark, sample_data):
    footprints_df = load_footprint_table(spark, sample_data)
    shapes_by_id = {
        row.footprint_id: row.shape for row in readable_shapes(footprints_df).collect()
    }
    sample = footprints.sample_for_map(footprints_df, size=300).collect()
    assert len({row.footprint_id for row in sample}) == 300
    for row in sample:
        rings = [ring for polygon in shapes_by_id[row.footprint_id] for ring in polygon]
        assert parse_wkt_points(row.wkt) == sum(rings, [])
    points = np.array([point for row in sample for point in parse_wkt_points(row.wkt)])
    bbox_centre = tuple((points.min(axis=0) + points.max(axis=0)) / 2)
    assert {(row.view_lon, row.view_lat) for row in sample} == {bbox_centre}


def test_perimeters_enclose_detections_and_count_intersecting_facilities(
    spark, sample_data
):
    detections_by_id = {
        row.detection_id: row
        for row in detections(load_hotspots(spark, sample_data)).collect()
    }
    points_by_complex = defaultdict(list)
    for row in records(run_reference_query("fire_complexes", sample_data)):
        detection = detections_by_id[row["detection_id"]]
        points_by_complex[row["complex_id"]].append(
            (detection.longitude, detection.latitude)
        )
    shapes = [
        row.shape
        for row in readable_shapes(load_facility_table(spark, sample_data)).collect()
    ]

    actual = complexes.fire_complex_perimeters(spark, sample_data).collect()
    assert {row.complex_id: row.detections for row in actual} == {
        k: len(v) for k, v in points_by_complex.items()
    }
    for row in actual:
        vertices = parse_wkt_points(row.perimeter_wkt)
        hull, points = [[[*vertices, vertices[0]]]], points_by_complex[row.complex_id]
        assert set(vertices) <= set(points)
        assert all(
            brute_force.turn(*edge, p) > -1e-15
            for edge in pairwise(vertices)
            for p in points
        )
        area = (
            sum(brute_force.turn(vertices[0], *edge) for edge in pairwise(vertices)) / 2
        )
        assert row.area_deg2 == pytest.approx(area, abs=1e-15)
        candidates = [
            shape for shape in shapes if math.dist(shape[0][0][0], vertices[0]) < 1
        ]
        assert row.facilities == sum(
            brute_force.intersect(hull, shape) for shape in candidates
        )


def test_projected_zone_matches_swept_cone_polygon(spark, tmp_path):
    shapes = brute_force.random_shapes(400, reach=250)
    winds = [(None, None), (-1.0, 90.0), (15.0, 200.0), (8.0, 33.0)]
    events = [fire(wind_speed_mph=mph, wind_direction_deg=deg) for mph, deg in winds]
    data_dir = write_data_dir(
        tmp_path, fire_events=events, facilities=list(map(facility, shapes))
    )

    expected = []
    for arrival_no, (event, (mph, deg)) in enumerate(zip(events, winds), 1):
        apex, right, left, _ = build_expected_cone(event)[0][0]
        shift = brute_force.step(
            apex, max(mph or 0, 0) * 1609.344 / 60, (deg or 0) + 180
        )
        swept = [
            [
                [
                    apex,
                    right,
                    *(brute_force.moved(p, shift) for p in (right, left)),
                    left,
                    apex,
                ]
            ]
        ]
        expected += [
            (
                arrival_no,
                facility_id,
                not brute_force.intersect(build_expected_cone(event), shape),
            )
            for facility_id, shape in enumerate(shapes, 1)
            if brute_force.intersect(swept, shape)
        ]
    actual_df = scenarios.projected_risk_zone(spark, data_dir)
    assert (
        sorted(actual_df.select("arrival_no", "facility_id", "newly_at_risk").collect())
        == expected
    )
    assert {
        arrival_no for arrival_no, _, newly_at_risk in expected if newly_at_risk
    } == {3, 4}


def test_hot_dry_weather_widens_cones_regardless_of_temperature_unit(spark, tmp_path):
    events = [
        fire(temperature=20.0, humidity_percent=80.0),
        fire(temperature=40.0, humidity_percent=10.0),
        fire(temperature=104.0, humidity_percent=10.0, sensor_id="nasa_viirs_high"),
        fire(temperature=104.0, humidity_percent=10.0, sensor_id="sensor_f"),
        fire(temperature=-999.0, humidity_percent=None),
        fire(temperature=77.0, is_fire=False, sensor_id="sensor_f"),
    ]
    downwind_and_off_axis = [
        facility([[square(0, -40)]]),
        facility([[square(50, -45)]]),
    ]
    data_dir = write_data_dir(
        tmp_path, fire_events=events, facilities=downwind_and_off_axis
    )
    rows = (
        scenarios.weather_severity_cones(spark, data_dir)
        .orderBy("arrival_no")
        .collect()
    )
    assert [row.severity for row in rows] == [
        "low",
        "extreme",
        "extreme",
        "extreme",
        "moderate",
    ]
    assert [row.temperature_c for row in rows[1:4]] == pytest.approx([40] * 3)
    assert [(row.usual_facilities, row.facilities) for row in rows[:2]] == [
        (1, 1),
        (1, 2),
    ]


def test_widened_cone_includes_all_baseline_facilities(spark, sample_data):
    baseline = records(run_reference_query("fire_impact_summary", sample_data))
    rows = scenarios.weather_severity_cones(spark, sample_data).collect()
    assert {r.arrival_no: r.usual_facilities for r in rows} == {
        r["arrival_no"]: r["total"] for r in baseline
    }
