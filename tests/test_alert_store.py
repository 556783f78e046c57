"""Tests for the alert store, its archive and the underlying tables, including failure recovery."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from firegrid.plans import alerts, maintenance, monitoring
from firegrid.schemas import STORED_ALERT_SCHEMA
from firegrid.sources import keyed_table, storage
from firegrid.sources.alert_store import AlertArchive, AlertStore
from firegrid.sources.append_table import AppendTable
from firegrid.sources.keyed_table import ConcurrentRewriteError, KeyedTable
from tests.support.executed import measured_work
from tests.support.rows import at, make_df

KEY_VALUE_SCHEMA = {"key": "bigint", "value": "bigint"}


def alert(
    event_id: str | None, name: str = "Oak School", days: float = 0, **fields
) -> dict:
    timestamps = {"event_time": at(days=days), "ingestion_ts": at(days=days)}
    return {"event_id": event_id, "building_name": name, **timestamps, **fields}


def read_event_ids(table) -> list[str]:
    return sorted(row.event_id for row in table.read().collect())


@pytest.fixture
def store(spark, tmp_path) -> AlertStore:
    return AlertStore(spark, str(tmp_path / "store"))


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, "key long, value long").coalesce(1)


def test_insert_update_list_and_clear(spark, store):
    store.upsert(make_df(spark, STORED_ALERT_SCHEMA, [alert("e1", temperature=95.0)]))
    batch_df = make_df(
        spark, STORED_ALERT_SCHEMA, [alert("e2", days=1), alert("e1"), alert(None)]
    )
    assert store.upsert(batch_df.drop("ingestion_ts")) == 2

    latest_rows = alerts.get_latest_alerts(store.read(), limit=10).collect()
    assert [(row.event_id, row.temperature) for row in latest_rows] == [
        ("e2", None),
        ("e1", None),
    ]
    assert all(row.ingestion_ts for row in latest_rows)

    store.clear()
    assert store.exists() and store.read().isEmpty()
    assert dict(store.read().dtypes) == STORED_ALERT_SCHEMA


def test_upsert_ignores_older_message_from_same_feed(spark, store):
    for msg_no in (None, 7, 3):
        row = alert("e1", msg_no=msg_no, building_type=str(msg_no))
        store.upsert(
            make_df(spark, {**STORED_ALERT_SCHEMA, "msg_no": "bigint"}, [row]),
            feed="run",
        )
    assert [row.building_type for row in store.read().collect()] == ["7"]


def test_missing_store_reads_as_empty_and_is_not_created(
    spark, store, tmp_path, caplog
):
    maintenance.purge_simulations(spark, store.path)
    store.clear()
    assert not any(tmp_path.iterdir())

    for query in (
        alerts.latest_alerts,
        alerts.live_alert_panel,
        alerts.alert_map_cones,
    ):
        assert query(spark, str(tmp_path)).collect() == []
    counts = alerts.alert_counts_by_source(spark, str(tmp_path)).collect()
    assert counts == [(source, 0, 0, 0) for source in ("all", "live", "sim")]
    assert monitoring.latency_report(spark, str(tmp_path)).first() == (
        0,
        0,
        None,
        None,
        None,
        None,
    )
    assert "missing or empty" in caplog.text


def test_retention_archives_only_alerts_older_than_cutoff(spark, store, tmp_path):
    archive = AlertArchive(spark, str(tmp_path / "archive"))
    store.upsert(
        make_df(
            spark,
            STORED_ALERT_SCHEMA,
            [alert("old", days=-7.01), alert("edge", days=-7)],
        )
    )

    assert maintenance.archive_old_alerts(spark, store.path, archive.path, 8, at()) == (
        2,
        0,
        2,
    )
    assert not (tmp_path / "archive").exists()
    assert maintenance.archive_old_alerts(spark, store.path, archive.path, 7, at()) == (
        2,
        1,
        1,
    )
    assert (read_event_ids(store), read_event_ids(archive)) == (["edge"], ["old"])

    maintenance.archive_old_alerts(spark, store.path, archive.path, 7, at(hours=1))
    assert (read_event_ids(store), read_event_ids(archive)) == ([], ["edge", "old"])
    assert {row.archive_label for row in archive.read().collect()} == {"2026_08_10"}


def test_interrupted_retention_completes_on_next_run(
    spark, store, tmp_path, monkeypatch
):
    archive = AlertArchive(spark, str(tmp_path / "archive"))
    store.upsert(
        make_df(spark, STORED_ALERT_SCHEMA, [alert("old", days=-9), alert("new")])
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "_commit", lambda *_: 1 / 0)
        maintenance.archive_old_alerts(spark, store.path, archive.path, now=at())
    assert (read_event_ids(store), read_event_ids(archive)) == (["new", "old"], ["old"])

    maintenance.archive_old_alerts(spark, store.path, archive.path, now=at(days=1))
    assert (read_event_ids(store), read_event_ids(archive)) == (["new"], ["old"])


def test_failed_write_leaves_keyed_and_append_tables_unchanged(spark, tmp_path, pairs):
    upsert_table = KeyedTable(spark, str(tmp_path / "keyed"), KEY_VALUE_SCHEMA, ["key"])
    append_table = AppendTable(spark, str(tmp_path / "appended"), KEY_VALUE_SCHEMA)
    failing_df = spark.range(8).selectExpr(
        "id AS key", "if(id = 7, raise_error('stop'), 5L) AS value"
    )
    for table, write in (
        (upsert_table, upsert_table.upsert),
        (append_table, append_table.append),
    ):
        write(pairs((1, 1)), "first")
        write(pairs((1, 2)), "first")
        with pytest.raises(PySparkException):
            write(failing_df, "second")
        assert table.read().collect() == [(1, 1)]


def test_compaction_preserves_rows_and_reader_snapshots(
    spark, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_LAYERS", 2)
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    expected = {0: -1}
    table.upsert(pairs((0, -1)))
    snapshot_df = table.read()
    for step in range(5):
        expected |= {step % 2: step, step + 10: step}
        table.upsert(pairs((step % 2, step), (step + 10, step)), unique=True)

    assert sorted(KeyedTable.open(spark, table.path).read().collect()) == sorted(
        expected.items()
    )
    assert snapshot_df.collect() == [(0, -1)]
    assert (
        len(storage.children(spark, f"{table.path}/layers")) - len(table.unused_paths())
        <= 2
    )


def test_writer_cleans_up_only_its_own_superseded_files(
    spark, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr(keyed_table, "GRACE_COMMITS", 0)
    previous_writer, writer = (
        KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]) for _ in range(2)
    )
    previous_writer.upsert(pairs((1, 1), (9, 1)))
    (previous_layer,) = tmp_path.glob("layers/*")
    writer.upsert(pairs((2, 2), (9, 2)))
    writer.delete(col("key") == 9)
    assert writer.unused_paths() == [str(previous_layer)]
    assert sorted(writer.read().collect()) == [(1, 1), (2, 2)]


def test_delete_preserves_concurrent_upserts_and_fails_on_concurrent_delete(
    spark, tmp_path, pairs
):
    writer, other_writer = (
        KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]) for _ in range(2)
    )
    writer.upsert(pairs((1, 1), (2, 2), (4, 4)))

    writer.delete(col("key") == 1, lambda _: other_writer.upsert(pairs((3, 3))))
    assert sorted(writer.read().collect()) == [(2, 2), (3, 3), (4, 4)]
    with pytest.raises(ConcurrentRewriteError):
        writer.delete(col("key") == 2, lambda _: other_writer.delete(col("key") != 3))
    assert writer.read().collect() == [(3, 3)]


def test_delete_rewrites_only_layers_containing_deleted_keys(spark, tmp_path, pairs):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    layers = []
    for rows in ([(1, 1), (2, 2)], [(3, 3)], [(1, 5), (4, 4)]):
        table.upsert(pairs(*rows))
        layers += set(map(str, tmp_path.glob("layers/*"))) - set(layers)

    assert table.delete(col("value") == 1) == 0 and table.unused_paths() == []
    assert table.delete(col("value") == 5) == 1
    assert set(table.unused_paths()) == {layers[0], layers[2]}
    assert sorted(table.read().collect()) == [(2, 2), (3, 3), (4, 4)]
    assert table.read(pairs((3, 0), (7, 0)).select("key")).collect() == [(3, 3)]


def test_retention_scans_layer_without_expired_alerts_once(spark, store, tmp_path):
    store.upsert(
        make_df(
            spark,
            STORED_ALERT_SCHEMA,
            [alert("old", days=-9), alert("resent", days=-9)],
        )
    )
    (initial_layer,) = tmp_path.glob("store/layers/*")
    recent_alerts = [alert("resent"), *(alert(f"e{i}") for i in range(999))]
    store.upsert(make_df(spark, STORED_ALERT_SCHEMA, recent_alerts))
    with measured_work(spark) as metrics:
        report = maintenance.archive_old_alerts(
            spark, store.path, f"{tmp_path}/archive", now=at()
        )
    assert report == (1001, 1, 1000) and store.table.unused_paths() == [
        str(initial_layer)
    ]
    assert 1000 < metrics.total("FileScan") < 1100


def test_read_scans_alerts_without_message_numbers_once(spark, store):
    store.upsert(
        make_df(spark, STORED_ALERT_SCHEMA, [alert(f"e{i}") for i in range(1000)])
    )
    store.upsert(make_df(spark, STORED_ALERT_SCHEMA, [alert("e1")]))
    with measured_work(spark) as metrics:
        assert len(store.read().collect()) == 1000
    assert 1000 < metrics.total("FileScan") < 1100


def test_retention_handles_duplicates_and_nulls(spark, store, tmp_path):
    archive = AlertArchive(spark, str(tmp_path / "archive"))
    assert maintenance.archive_old_alerts(
        spark, store.path, archive.path, now=at()
    ) == (0, 0, 0)
    initial_rows = [
        alert(event_id, days=-9) for event_id in ("old", "resent", "", None)
    ]
    initial_rows += [alert("undated", ingestion_ts=None), alert("backdated")]
    for rows in (initial_rows, [alert("resent"), alert("backdated", days=-9)]):
        store.upsert(make_df(spark, STORED_ALERT_SCHEMA, rows * 2), unique=True)

    assert maintenance.archive_old_alerts(
        spark, store.path, archive.path, now=at()
    ) == (8, 5, 3)
    assert read_event_ids(store) == ["resent", "undated", "undated"]
    assert read_event_ids(archive) == ["", "", "backdated", "old", "old"]

    assert store.delete(lit(True)) == 3
    assert maintenance.archive_old_alerts(
        spark, store.path, archive.path, now=at()
    ) == (0, 0, 0)


def test_delete_applies_predicate_to_current_row_per_key(spark, tmp_path):
    rng = random.Random(0)
    schema = {**KEY_VALUE_SCHEMA, "feed": "string", "number": "bigint"}
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], ["feed", "number"])
    choices = {"value": [None, *range(6)], "feed": "ab", "number": [None, 1, 2, 3]}
    for _ in range(4):
        rows = [
            {"key": key}
            | {name: rng.choice(values) for name, values in choices.items()}
            for key in rng.sample(range(400), 200)
        ]
        table.upsert(make_df(spark, schema, rows), unique=True)
    rows_before = sorted(table.read().collect())
    callback_rows = []
    matching_rows = [row for row in rows_before if row.value in range(3)]

    selection = table.select(col("value") < 3)
    assert table.delete(
        selection, lambda df: callback_rows.extend(df.collect())
    ) == len(matching_rows)
    assert (
        selection.total == len(rows_before) and sorted(callback_rows) == matching_rows
    )
    assert sorted(table.read().collect()) == [
        row for row in rows_before if row not in matching_rows
    ]
