"""Tests for late data, throttling, restarts, logging and shutdown on small synthetic streams."""

from __future__ import annotations

import logging
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from threading import Event

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from firegrid.operators.frames import empty_dataframe
from firegrid.schemas import FIRE_EVENT_SCHEMA, HOTSPOT_ROW_SCHEMA, MESSAGE_SCHEMA
from firegrid.sources.alert_store import AlertStore
from firegrid.sources.append_table import AppendTable
from firegrid.sources.files import table_path, write_csv
from firegrid.sources.keyed_table import KeyedTable
from firegrid.sources.topics import BatchLimit, open_topic, stream_parquet
from firegrid.streaming import (
    aggregates,
    dedup,
    episodes,
    live,
    notifications,
    satellite,
)
from firegrid.streaming.runtime import StreamSettings
from tests.support.compare import assert_same_table, run_reference_query
from tests.support.rows import (
    make_arrow_table,
    at,
    facility,
    fire,
    make_df,
    write_stream_input,
    message,
    make_hotspot_row,
    square,
    write_data_dir,
)


def test_multi_batch_feed_is_replayed_in_order(spark, sample_data, monkeypatch):
    monkeypatch.setattr(BatchLimit, "max_bytes", lambda *_: 1000)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    deduped_df = dedup.fire_event_dedup_stream(session, sample_data)
    assert len({path.rsplit("/", 1)[0] for path in deduped_df.inputFiles()}) > 1
    assert_same_table(
        deduped_df.toArrow(),
        run_reference_query("fire_event_dedup_stream", sample_data),
    )


def test_hotspot_ingest_logs_polls_and_triggers_every_five_minutes(
    spark, empty_data, tmp_path, caplog, monkeypatch
):
    caplog.set_level(logging.INFO, "firegrid")
    rows = [
        make_hotspot_row(),
        make_hotspot_row(50),
        make_hotspot_row(polled_at=at(hours=1)),
        make_hotspot_row(99, polled_at=at(hours=1)),
        make_hotspot_row(polled_at=at(hours=2)),
    ]
    polls_path = write_csv(
        make_df(spark, HOTSPOT_ROW_SCHEMA, rows), str(tmp_path / "polls")
    )
    paths = (
        polls_path,
        table_path(empty_data, "weather_responses"),
        str(tmp_path / "events"),
    )
    settings = StreamSettings(str(tmp_path / "progress"), drain=True)
    satellite.start_hotspot_ingest(spark, *paths, settings).awaitTermination()
    assert "T00:00:00.000000Z: published 2" in caplog.text
    assert "T01:00:00.000000Z: published 1" in caplog.text
    assert "T02:00:00.000000Z: published 0" in caplog.text
    assert [row.msg_key for row in open_topic(spark, paths[-1]).replay().collect()] == [
        None
    ] * 3

    monkeypatch.setattr(
        satellite,
        "start_stream",
        lambda df, handler, stream_settings, mode: stream_settings,
    )
    assert satellite.start_hotspot_ingest(spark, *paths, settings).interval_s == 300


def test_late_reading_merges_two_stored_episodes(spark, tmp_path):
    for minutes in ([0, 60, 200], [], [30], [-30]):
        readings = [fire(event_time=at(minutes=minute)) for minute in minutes]
        input_path = write_stream_input(
            tmp_path / "in", make_arrow_table(FIRE_EVENT_SCHEMA, readings)
        )
    stream_df = stream_parquet(
        spark, input_path, FIRE_EVENT_SCHEMA, BatchLimit(files=1)
    )
    output_path = str(tmp_path / "out")
    settings = StreamSettings(str(tmp_path / "progress"), drain=True)
    episodes.start_fire_episodes(stream_df, output_path, settings).awaitTermination()
    actual = (
        episodes.read_episodes(spark, output_path)
        .orderBy("first_time")
        .toArrow()
        .to_pylist()
    )
    assert [
        (row["first_time"], row["last_time"], row["readings"]) for row in actual
    ] == [
        (at(minutes=-30), at(minutes=60), 4),
        (at(minutes=200), at(minutes=200), 1),
    ]


def test_watermark_closes_old_windows_and_evicts_state(spark, tmp_path):
    for day in (0, 3, 3, 0):
        alert = message({"event_id": "e", "event_time": at(days=day)})
        topic_path = write_stream_input(
            tmp_path / "in", make_arrow_table(MESSAGE_SCHEMA, [alert])
        )
    messages_df = open_topic(spark, topic_path).stream(BatchLimit(files=1))
    output_path = str(tmp_path / "out")
    settings = StreamSettings(str(tmp_path / "progress"), drain=True)
    query = aggregates.start_alert_rates(
        messages_df, output_path, settings, horizon="1 day"
    )
    query.awaitTermination()
    rates_df = KeyedTable.open(spark, output_path).read().orderBy("window_start")
    assert [row.alerts for row in rates_df.collect()] == [1, 2]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1


def test_alert_burst_for_one_building_is_throttled_across_runs(spark):
    minutes = [0, 10, 20, 30, 40, 50, 59, 5, 60, 61, 119, 120, 500, 130, 131, 132, 133]
    messages_df = make_df(
        spark,
        MESSAGE_SCHEMA,
        [message({"building_geom": "g"}, at(minutes=m)) for m in minutes],
    )
    alerts_df = notifications.parse_building_alerts(messages_df)
    empty_state_df = empty_dataframe(spark, notifications.COOLDOWN_STATE_SCHEMA)
    sent_df, state_df = notifications.throttle_alerts(
        alerts_df, empty_state_df, run_length=3
    )
    actual = sent_df.select("msg_no", "notification_no", "held_before").collect()
    assert sorted(actual) == [(1, 1, 0), (9, 2, 7), (12, 3, 2), (13, 4, 0)]
    assert state_df.select("sent", "held").collect() == [(4, 4)]


@pytest.fixture
def one_fire(tmp_path) -> tuple[str, str, str]:
    """Write one fire and a facility in its cone; return the event, facility and alert paths."""
    data_dir = write_data_dir(
        tmp_path / "data", facilities=[facility([[square(0, -30)]], kind=None)]
    )
    events_path = write_stream_input(
        tmp_path / "events", make_arrow_table(MESSAGE_SCHEMA, [message(fire())])
    )
    return events_path, table_path(data_dir, "facilities"), str(tmp_path / "alerts")


def test_fresh_start_reemits_alerts_but_restart_does_not(spark, tmp_path, one_fire):
    settings = StreamSettings(str(tmp_path / "progress"), drain=True)
    counts = []
    alerts_table = AppendTable(spark, one_fire[-1], MESSAGE_SCHEMA)
    for fresh in (False, False, True, False):
        live.start_risk_alerts(
            spark, *one_fire, replace(settings, fresh=fresh)
        ).awaitTermination()
        counts.append(alerts_table.read().count())
    assert counts == [1, 1, 2, 2]
    assert "building_type" not in alerts_table.read().first().payload


def test_live_system_runs_until_stopped(spark, tmp_path, one_fire, caplog):
    caplog.set_level(logging.INFO, "firegrid")
    store = AlertStore(spark, str(tmp_path / "store"))
    stop_event = Event()
    settings = StreamSettings(str(tmp_path / "progress"), interval_s=0.2)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            live.run_live_system,
            spark,
            *one_fire,
            store.path,
            settings,
            stop_event,
            "now",
        )
        try:
            deadline = time.monotonic() + 120
            while not (
                "in all" in caplog.text or future.done() or time.monotonic() > deadline
            ):
                time.sleep(0.5)
        finally:
            stop_event.set()
        future.result()
    assert store.read().filter("ingestion_ts > now() - INTERVAL 1 HOUR").count() == 1
    assert "1 in all" in caplog.text
    assert not spark.streams.active


def test_stream_failure_stops_live_system(spark, tmp_path, one_fire):
    write_stream_input(
        tmp_path / "events", pa.table({"msg_no": ["not a number"], "payload": ["{}"]})
    )
    settings = StreamSettings(str(tmp_path / "progress"))
    with pytest.raises(StreamingQueryException):
        live.run_live_system(spark, *one_fire, str(tmp_path / "store"), settings)
    assert not spark.streams.active
