"""Tests for file sources, topics and scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from firegrid.plans.events import publish_events, typed_events
from firegrid.plans.hotspots import read_hotspots, register_new_detections
from firegrid.schemas import (
    FIRE_EVENT_SCHEMA,
    HOTSPOT_ROW_SCHEMA,
    MESSAGE_SCHEMA,
    POI_SCHEMA,
)
from firegrid.sources import files, storage, topics
from tests.support.compare import records
from tests.support.rows import START, make_df, make_hotspot_row


def test_csv_round_trip_preserves_special_characters_and_nulls(spark, tmp_path):
    names = [
        'a "b", c',
        "line\nbreak",
        "cr\r\nlf",
        "back\\slash\\",
        "  padded ",
        "",
        None,
        "#é😀",
    ]
    pois_df = make_df(
        spark, POI_SCHEMA, [{"id": name, "lat": 1 / 3, "name": name} for name in names]
    )
    path = files.write_csv(pois_df.coalesce(1), str(tmp_path / "pois"))
    assert (
        files.read_csv(spark, path, POI_SCHEMA, "points").collect() == pois_df.collect()
    )


def test_read_hotspots_tolerates_empty_polls_and_malformed_rows(spark, tmp_path):
    # The malformed rows are synthetic.
    header = ",".join(HOTSPOT_ROW_SCHEMA)
    (tmp_path / "empty.csv").write_text(f"{header}\n")
    assert read_hotspots(spark, str(tmp_path)).collect() == []
    (tmp_path / "ragged.csv").write_text(f"{header}\n1,never,34\n2{',' * 20}\n")
    assert [row[:3] for row in read_hotspots(spark, str(tmp_path)).collect()] == [
        (1, None, "34"),
        (2, None, None),
    ]


def test_delivery_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    lines = [f"line {line_no} {'x' * (line_no % 50)}" for line_no in range(1, 601)]
    (tmp_path / "a.geojson").write_text("\n".join(lines[:500]))
    (tmp_path / "b.geojson").write_text("\n".join(lines[500:]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    lines_df = files.read_delivery_lines(session, str(tmp_path)).select(
        "line_no", "line_text"
    )
    assert sorted(lines_df.collect()) == list(enumerate(lines, 1))


def test_published_events_round_trip_in_order(spark, sample_data, tmp_path):
    events_df = files.read_table(spark, sample_data, "fire_events")
    topic = topics.open_topic(spark, str(tmp_path))
    publish_events(events_df.repartition(3), topic)
    part_files = sorted(tmp_path.glob("*/part-*"))
    msg_numbers = [
        msg_no
        for path in part_files
        for msg_no in pq.read_table(path)["msg_no"].to_pylist()
    ]
    assert msg_numbers == sorted(msg_numbers)
    replayed_df = typed_events(topic.replay())
    assert records(replayed_df.orderBy("arrival_no")) == records(
        events_df.select(*FIRE_EVENT_SCHEMA).orderBy("arrival_no")
    )


def test_replayed_batch_has_no_new_detections(spark, tmp_path):
    polls_df = make_df(
        spark,
        HOTSPOT_ROW_SCHEMA,
        [make_hotspot_row(confidence="low"), make_hotspot_row(), make_hotspot_row(50)],
    )
    assert sorted(
        row.row_no for row in register_new_detections(polls_df, str(tmp_path)).collect()
    ) == [1, 3]
    assert register_new_detections(polls_df, str(tmp_path)).isEmpty()


def test_kafka_uri_parsing_and_record_conversion(spark):
    topic = topics.open_topic(spark, "kafka://a:9092,b:9092/fire_events")
    assert (topic.servers, topic.name) == ("a:9092,b:9092", "fire_events")
    with pytest.raises(ValueError):
        topics.open_topic(spark, "kafka://a:9092")

    kafka_df = spark.createDataFrame(
        [(7, START, b"k", b"{}")], ["offset", "timestamp", "key", "value"]
    )
    messages_df = topics.from_kafka_records(kafka_df)
    assert dict(messages_df.dtypes) == MESSAGE_SCHEMA
    assert records(topics.to_kafka_records(messages_df)) == [
        {"key": "k", "value": "{}"}
    ]


def test_scratch_uses_shared_dir_and_cleanup_is_scoped_to_batch(spark):
    persistent_dir = Path(storage.create_scratch_dir(spark, "lasting"))
    with storage.short_lived_scratch():
        batch_dir = Path(storage.create_scratch_dir(spark, "passing"))
        assert batch_dir.exists()
    assert persistent_dir.exists() and not batch_dir.exists()
    assert persistent_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
