"""Test that streaming jobs match reference results across micro-batches, restarts and crashes."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from firegrid.functions.timestamps import parse_iso
from firegrid.plans.events import typed_events
from firegrid.plans.maintenance import create_scratch_store
from firegrid.schemas import TABLE_SCHEMAS
from firegrid.sources.alert_store import AlertStore
from firegrid.sources.files import table_path, write_csv
from firegrid.sources.keyed_table import KeyedTable
from firegrid.sources.topics import BatchLimit, open_topic, stream_parquet
from firegrid.streaming import live, satellite
from firegrid.streaming.aggregates import (
    start_alert_rates,
    start_fire_activity,
    start_sensor_status,
)
from firegrid.streaming.confirmation import start_confirmation
from firegrid.streaming.dedup import start_event_dedup
from firegrid.streaming.episodes import read_episodes, start_fire_episodes
from firegrid.streaming.notifications import start_notifications
from firegrid.streaming.runtime import StreamSettings
from tests.support.compare import assert_same_table, run_reference_query

NUM_FEED_PARTS = 3
CONCURRENT_STREAMS = 6
EVENTS = "fire_events"
ALERTS = "alert_messages"
POLLS = "hotspot_rows"


class IncrementalFeeds:
    """Simulate streaming sources by writing each table in parts to its own input directory."""

    def __init__(self, spark, data_dir: str, folder: Path):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self.output = self.path("output")

    def path(self, name: str) -> str:
        return str(self.folder / name)

    def table(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def stream(self, name: str):
        return stream_parquet(
            self.spark, self.path(name), TABLE_SCHEMAS[name], BatchLimit()
        )

    def run(self, start_query, *table_names: str, as_csv: bool = False) -> None:
        """Run a job once per part, simulating a crash before the second run's checkpoint commit."""
        for part in range(NUM_FEED_PARTS):
            for name in table_names:
                self._land(name, part, as_csv)
            if query := start_query(StreamSettings(self.path("progress"), drain=True)):
                query.awaitTermination()
            if part == 1:
                commits = list(self.folder.glob("progress/**/commits/*1*"))
                assert commits
                for commit in commits:
                    commit.unlink()

    def _land(self, name: str, part: int, as_csv: bool) -> None:
        table = pq.read_table(self.table(name))
        part_size = table.num_rows // NUM_FEED_PARTS + 1
        table = table.sort_by(table.column_names[0]).slice(part * part_size, part_size)
        if as_csv:
            write_csv(self.spark.createDataFrame(table), f"{self.path(name)}/{part}")
        else:
            (self.folder / name).mkdir(exist_ok=True)
            pq.write_table(table, self.folder / name / f"{part}.parquet")


def read_keyed(spark, path: str):
    return KeyedTable.open(spark, path).read()


def read_appended(spark, path: str):
    return spark.read.option("recursiveFileLookup", "true").parquet(path)


def make_stream_scenario(start_query, read_output, *table_names: str):
    def run_scenario(feeds: IncrementalFeeds):
        feeds.run(
            lambda settings: start_query(
                *map(feeds.stream, table_names), feeds.output, settings
            ),
            *table_names,
        )
        return read_output(feeds.spark, feeds.output)

    return run_scenario


def risk_alerts(feeds: IncrementalFeeds):
    paths = (feeds.path("fire_messages"), feeds.table("facilities"), feeds.output)
    feeds.run(partial(live.start_risk_alerts, feeds.spark, *paths), "fire_messages")
    return live.read_published_alerts(feeds.spark, feeds.output)


def alert_sink(feeds: IncrementalFeeds):
    store = create_scratch_store(feeds.spark, feeds.data_dir)
    paths = (feeds.path(ALERTS), store.path)
    feeds.run(
        partial(live.start_alert_sink, feeds.spark, *paths, stamp="received"), ALERTS
    )
    return store.read()


def live_system(feeds: IncrementalFeeds):
    paths = (
        feeds.path("fire_messages"),
        feeds.table("facilities"),
        feeds.path("topic"),
    )
    run_system = partial(
        live.run_live_system, feeds.spark, *paths, feeds.output, stamp="received"
    )
    feeds.run(run_system, "fire_messages")
    return AlertStore(feeds.spark, feeds.output).read()


def hotspot_ingest(feeds: IncrementalFeeds):
    paths = (feeds.path(POLLS), feeds.table("weather_responses"), feeds.output)
    feeds.run(
        partial(satellite.start_hotspot_ingest, feeds.spark, *paths), POLLS, as_csv=True
    )
    return typed_events(open_topic(feeds.spark, feeds.output).replay())


def satellite_alerts(feeds: IncrementalFeeds):
    table_paths = (feeds.table("weather_responses"), feeds.table("facilities"))
    paths = (feeds.path(POLLS), *table_paths, feeds.output)
    feeds.run(
        partial(satellite.start_satellite_alerts, feeds.spark, *paths),
        POLLS,
        as_csv=True,
    )
    alerts_df = live.read_published_alerts(feeds.spark, feeds.output)
    return alerts_df.withColumn("event_time", parse_iso("event_time"))


SCENARIOS = {
    "satellite_confirmation_stream": make_stream_scenario(
        start_confirmation, read_appended, EVENTS, POLLS
    ),
    "satellite_risk_stream": satellite_alerts,
    "fire_to_store_stream": live_system,
    "hotspot_ingest_stream": hotspot_ingest,
    "risk_alert_stream": risk_alerts,
    "facility_notification_stream": make_stream_scenario(
        start_notifications, read_appended, ALERTS
    ),
    "alert_sink_stream": alert_sink,
    "alert_rate_stream": make_stream_scenario(start_alert_rates, read_keyed, ALERTS),
    "fire_activity_stream": make_stream_scenario(
        start_fire_activity, read_keyed, EVENTS
    ),
    "sensor_status_stream": make_stream_scenario(
        start_sensor_status, read_keyed, EVENTS
    ),
    "sensor_fire_sessions_stream": make_stream_scenario(
        start_fire_episodes, read_episodes, EVENTS
    ),
    "fire_event_dedup_stream": make_stream_scenario(
        start_event_dedup, read_appended, EVENTS
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_data, tmp_path_factory):
    """Yield a future per selected scenario, run concurrently because small batches mostly wait."""
    items = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(CONCURRENT_STREAMS)
    yield {
        name: pool.submit(
            SCENARIOS[name],
            IncrementalFeeds(spark, sample_data, tmp_path_factory.mktemp(name)),
        )
        for name in (item.callspec.params["query"] for item in items)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SCENARIOS)
def test_streams_are_idempotent_across_restarts_and_batch_replays(
    outcomes, sample_data, query
):
    expected = run_reference_query(query, sample_data)
    assert expected.num_rows
    assert_same_table(
        outcomes[query].result().select(expected.column_names).toArrow(), expected
    )
