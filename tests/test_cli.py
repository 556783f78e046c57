"""End-to-end tests that run the jobs through the CLI on raw input files."""

from __future__ import annotations

import csv
import json
import logging
from threading import Event

import pytest

from firegrid import cli
from firegrid.sources.alert_store import AlertStore
from firegrid.sources.files import table_path
from firegrid.sources.keyed_table import KeyedTable
from firegrid.streaming.live import read_published_alerts
from tests.support.rows import (
    at,
    facility,
    feature,
    fire,
    message,
    spot,
    square,
    weather,
    write_data_dir,
)

SCHOOL = [[square(0, -30)]]
CLINIC = [[square(9000, 0)]]
SHED = [[square(20, 20)]]
HOME = "{1},{0}".format(*spot(0, 0))


@pytest.fixture(scope="module")
def run(spark):
    def run_cli(*args, stopped: bool = False) -> None:
        options = vars(cli.build_parser().parse_args(list(map(str, args))))
        stop_event = Event()
        if stopped:
            stop_event.set()
        cli.run_command(spark, stop_event, **options)

    return run_cli


@pytest.fixture(scope="module")
def site(run, tmp_path_factory):
    """Create a directory with raw footprints, OSM responses, weather and static build output."""
    site_dir = tmp_path_factory.mktemp("site")
    features = ",\r\n".join(map(feature, (SCHOOL, CLINIC, SHED)))
    (site_dir / "state.geojson").write_text(
        f'{{"type":"FeatureCollection","features":[\n{features}]}}'
    )
    elements = [
        {
            "type": "node",
            "id": node_id,
            "lon": lon,
            "lat": lat,
            "tags": {"amenity": amenity, "name": name},
        }
        for node_id, (lon, lat), amenity, name in (
            (1, spot(1, -29), "school", 'Oak, "Old" School'),
            (2, spot(9001, 1), "clinic", "Far Clinic"),
        )
    ]
    (site_dir / "answers").mkdir()
    (site_dir / "answers" / "1.json").write_text(
        json.dumps({"elements": elements}, indent=1)
    )
    # Synthetic error response.
    (site_dir / "answers" / "2.json").write_text("<html>busy</html>")
    write_data_dir(site_dir, weather_responses=[weather(at(hours=-1))])
    run(
        "build-from-raw",
        site_dir / "state.geojson",
        site_dir / "answers",
        site_dir / "built",
    )
    return site_dir


@pytest.fixture(autouse=True)
def job_reports(caplog):
    caplog.set_level(logging.INFO, "firegrid")


def test_static_build_overwrites_output_and_logs_each_stage(run, site, caplog):
    run("build-from-raw", site / "state.geojson", site / "answers", site / "built")
    for expected_log in ("3 footprints", "2 points", "skipped 1 bad", "2 facilities"):
        assert expected_log in caplog.text
    assert len(list(site.glob("built/facilities/cell=*/*.parquet"))) == 2
    rows = [
        row
        for part in site.glob("built/pois/*.csv")
        for row in csv.DictReader(part.open())
    ]
    assert list(rows[0]) == ["id", "lat", "lon", "type", "name"]
    assert {row["name"] for row in rows} == {'Oak, "Old" School', "Far Clinic"}


def test_extract_and_export_commands(spark, run, site, tmp_path, caplog):
    run("extract-features", site / "state.geojson", tmp_path / "lines")
    assert (
        spark.read.json(str(tmp_path / "lines")).filter("type = 'Feature'").count() == 3
    )
    lon, lat = spot(0, 0)
    run(
        "extract-viewport",
        site / "built/footprints",
        tmp_path / "view",
        "--lat",
        lat,
        "--lon",
        lon,
    )
    assert "found 2 buildings" in caplog.text
    run("export-hexagons", site / "built/facilities", tmp_path / "hexagons")
    assert len(list(tmp_path.glob("hexagons/h3_res7=*"))) == 2


def test_simulated_fire_appears_on_dashboard_and_is_purged(
    spark, run, site, tmp_path, capsys
):
    facilities_path = site / "built/facilities"
    events_path, alerts_path, store_path = (
        tmp_path / name for name in ("events", "alerts", "store")
    )
    run(
        "what-if",
        HOME,
        site / "weather_responses.parquet",
        facilities_path,
        "--publish-to",
        events_path,
    )
    run(
        "live",
        events_path,
        facilities_path,
        alerts_path,
        store_path,
        "--progress",
        tmp_path / "progress",
        "--drain",
    )
    capsys.readouterr()

    run("city", HOME, facilities_path, store_path, "--source", "sim")
    stdout = capsys.readouterr().out
    assert "Education|   true" in stdout and "Far Clinic" not in stdout
    run("panel", store_path)
    assert "Old" in capsys.readouterr().out
    run("search", facilities_path, "far", "--category", "Medical")
    assert "Far Clinic" in capsys.readouterr().out

    run("purge-simulations", store_path)
    assert AlertStore(spark, str(store_path)).read().isEmpty()


def test_satellite_alerts_are_deduplicated_across_polls(spark, run, site, tmp_path):
    csv_path = tmp_path / "download.csv"
    polls_path = tmp_path / "polls"
    alerts_path = tmp_path / "alerts"
    input_paths = (
        polls_path,
        site / "weather_responses.parquet",
        site / "built/facilities",
    )
    for minute, acq_times in enumerate([["942"], [], ["942", "1120"]]):
        rows = "".join(f"{HOME},0.4,2026-08-09,{acq_time}\n" for acq_time in acq_times)
        csv_path.write_text(f"latitude,longitude,scan,acq_date,acq_time\n{rows}")
        run(
            "land-poll",
            csv_path,
            polls_path,
            "--polled-at",
            at(minutes=minute).isoformat(),
        )
        run(
            "satellite-alerts",
            *input_paths,
            alerts_path,
            "--progress",
            tmp_path / "progress",
            "--drain",
        )
    alerts_df = read_published_alerts(spark, str(alerts_path)).select(
        "event_time", "sensor_id", "wind_speed_mph"
    )
    assert sorted(alerts_df.collect()) == [
        (f"2026-08-10T00:0{minute}:00.000000Z", "nasa_viirs_n/a", 10.0)
        for minute in (0, 2)
    ]


def test_backfill_overwrites_only_partitions_in_date_range(spark, run, tmp_path):
    def run_backfill(name: str, days: list[int], *options) -> list[tuple[int, str]]:
        events = [
            fire(event_time=at(days=day), event_id=f"{name}{day}") for day in days
        ]
        data_dir = write_data_dir(
            tmp_path / name, fire_events=events, facilities=[facility(SCHOOL)]
        )
        input_paths = (
            table_path(data_dir, table) for table in ("fire_events", "facilities")
        )
        run("backfill-alerts", *input_paths, tmp_path / "alerts", *options)
        rows = spark.read.parquet(str(tmp_path / "alerts")).collect()
        return sorted((row.event_date.day, row.event_id) for row in rows)

    assert run_backfill("old", [0, 1, 2]) == [(10, "old0"), (11, "old1"), (12, "old2")]
    assert run_backfill("new", [0, 1], "--first-day", "2026-08-11") == [
        (10, "old0"),
        (11, "new1"),
    ]


def test_raw_messages_are_validated_and_update_sensor_status(
    spark, run, tmp_path, caplog
):
    # The truncated payload is synthetic.
    messages = [
        message(fire()),
        message(fire(temperature=None)),
        message('{"event_id": "a'),
    ]
    topic_path = table_path(
        write_data_dir(tmp_path, fire_messages=messages), "fire_messages"
    )
    run("validate-events", topic_path, tmp_path / "accepted", tmp_path / "quarantine")
    assert "accepted 1 messages and set 2 aside" in caplog.text
    quarantined_rows = (
        spark.read.parquet(str(tmp_path / "quarantine")).orderBy("msg_no").collect()
    )
    assert [row.problems for row in quarantined_rows] == [
        ["temperature"],
        ["unreadable"],
    ]
    assert quarantined_rows[1].payload == '{"event_id": "a'

    run(
        "sensor-status",
        topic_path,
        tmp_path / "status",
        "--progress",
        tmp_path / "progress",
        "--drain",
    )
    assert KeyedTable.open(spark, str(tmp_path / "status")).read().first().readings == 2


def test_backlog_is_merged_reported_archived_and_cleared(
    spark, run, tmp_path, caplog, capsys
):
    alerts = [
        message(
            {"event_id": "e", "building_name": f"day {day}", "event_time": at()},
            at(days=day),
        )
        for day in (0, 5)
    ]
    topic_path = table_path(
        write_data_dir(tmp_path, alert_messages=alerts), "alert_messages"
    )
    store_path = tmp_path / "store"
    run("merge-alerts", topic_path, store_path)
    assert "{'insert': 2}" in caplog.text
    run("watch-panel", store_path, stopped=True)
    assert "day 5" in capsys.readouterr().out
    run("retention", store_path, tmp_path / "archive", "--now", "2026-08-20")
    assert "2 alerts before, 1 archived, 1 after" in caplog.text
    run("clear-alerts", store_path)
    assert AlertStore(spark, str(store_path)).read().isEmpty()


def test_exit_code_reports_success_or_failure(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    assert cli.main(["list-queries"]) == 0
    assert cli.main(["overview", str(tmp_path / "absent")]) == 1
    captured = capsys.readouterr()
    assert (
        "wind_cones" in captured.out
        and "error: facility table not found" in captured.err
    )


def test_named_query_writes_output(spark, run, small_data, tmp_path):
    run("query", "alert_counts_by_source", small_data, "--output", tmp_path / "counts")
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 3
    with pytest.raises(ValueError, match="wind_cones"):
        run("query", "fires_in", small_data)


@pytest.mark.parametrize(
    ("command", "missing"),
    [
        ("ingest-footprints absent out", "deliveries"),
        ("extract-viewport absent out", "footprint table"),
        ("build-facilities . absent out", "extract of points of interest"),
        ("risk-alerts . absent out --progress progress", "facility table"),
    ],
)
def test_missing_input_fails_before_writing_output(run, tmp_path, command, missing):
    subcommand, *args = command.split()
    with pytest.raises(FileNotFoundError, match=f"{missing} not found"):
        run(
            subcommand,
            *(arg if arg.startswith("--") else tmp_path / arg for arg in args),
        )
    assert not any(tmp_path.iterdir())
