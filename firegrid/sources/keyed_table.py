"""Merge-on-read upserts on plain Parquet, which has no MERGE.

A table is a list of *layers*: immutable Parquet directories with one row per key. An upsert appends
a layer, so its cost depends on batch size rather than table size. On read, later layers override
earlier ones. A change is committed by atomically renaming a small numbered manifest that lists the
layers, so a job that fails midway leaves the table unchanged.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lag,
    lit,
    max_by,
    struct,
)

from firegrid.operators.frames import empty_dataframe, last_per_key, union_all
from firegrid.schemas import ColumnTypes, to_ddl
from firegrid.sources import storage

MAX_LAYERS = 16
GRACE_COMMITS = 64
"""Number of commits for which a replaced layer is retained for in-flight readers."""


class ConcurrentRewriteError(RuntimeError):
    """Another job replaced the rows that this one was rewriting. Nothing was committed."""


class _Manifest(NamedTuple):
    number: int
    layers: list[str]
    last_batch: str | None


class Selection(NamedTuple):
    """The ``total`` and ``matching`` row counts for a condition on a snapshot of ``layers``.

    ``holders`` are the indices of the layers that contain matching keys. For most stored rows the
    condition alone suffices; ``contested`` lists keys with multiple rows, of which any matches.
    """

    condition: Column
    layers: Sequence[str] = ()
    total: int = 0
    matching: int = 0
    holders: Sequence[int] = ()
    contested: DataFrame | None = None


def _manifest_path(table_path: str, number: int) -> str:
    return f"{table_path}/manifests/{number:012d}.json"


class KeyedTable:
    """A persistent table with one row per non-null key.

    Conflicts are resolved by last-write-wins. If ``version`` names a feed column and a sequence
    number column, the row with the highest sequence number from the feed that wrote last is kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: ColumnTypes,
        keys: Sequence[str],
        version: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = layout
        self._keys = list(keys)
        self._version = list(version)
        self._written: dict[str, storage.UniquePath] = {}
        self._replaced_at: dict[str, int] = {}

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedTable:
        """Open an existing table with the schema and keys it was created with."""
        manifest_path = storage.require_path(
            spark, _manifest_path(path.rstrip("/"), 1), "keyed table"
        )
        metadata = json.loads(storage.read_text(spark, manifest_path))
        return cls(
            spark, path, metadata["columns"], metadata["keys"], metadata["version"]
        )

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._manifest().number > 0

    def create(self) -> KeyedTable:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(lambda current: current)
        return self

    def read(self, lookup_keys: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table, or an empty DataFrame if it does not exist.

        ``lookup_keys`` has some or all key columns and filters each layer before the merge.
        """
        return self._merged(self._manifest().layers, lookup_keys)

    def has_batch(self, batch_id: str) -> bool:
        """Return whether ``batch_id`` is the most recently committed batch ID."""
        return self._manifest().last_batch == batch_id

    def upsert(
        self, rows: DataFrame, batch_id: str | None = None, unique: bool = False
    ) -> int:
        """Insert or replace whole rows and return the number of keys written.

        Streams pass ``batch_id`` for idempotency: a batch redelivered after a crash is skipped.
        Set ``unique`` if the input already has one row per key, to avoid a deduplication shuffle.
        """
        if batch_id is not None and self.has_batch(batch_id):
            return 0
        rows = rows.select(*self.layout)
        layer = self._write(
            rows if unique else last_per_key(rows, self._keys, self._version)
        )
        row_count = self._scan(layer).count()
        if not row_count:
            self._written.pop(layer).remove()
            return 0
        manifest = self._commit(
            lambda current: current._replace(
                layers=[*current.layers, layer],
                last_batch=batch_id or current.last_batch,
            )
        )
        if len(manifest.layers) > MAX_LAYERS:
            self._compact(manifest.layers)
        return row_count

    def select(self, condition: Column) -> Selection:
        """Count all rows and locate the matching ones in a single column-pruned scan."""
        condition = coalesce(condition, lit(False))
        if not (layers := self._manifest().layers):
            return Selection(condition)
        observation = Observation()
        layer_indices = range(len(layers))
        annotated_df = self._judged(layers, condition).observe(
            observation,
            expr("count_if(_current) AS total"),
            expr("count_if(_current AND _matches) AS matching"),
            *(
                expr(f"count_if(_goes AND _layer = {index}) AS going_{index}")
                for index in layer_indices
            ),
        )
        conflicts = annotated_df.filter("_contested AND NOT _repeat")
        conflicts = conflicts.select(*self._keys, "_layer", "_winner", "_goes")
        conflicts = storage.materialize(conflicts, "contested")
        counts = observation.get
        affected_indices = [
            index for index in layer_indices if counts[f"going_{index}"]
        ]
        return Selection(
            condition,
            layers,
            counts["total"],
            counts["matching"],
            affected_indices,
            conflicts,
        )

    def delete(
        self,
        condition: Column | Selection,
        first: Callable[[DataFrame], None] | None = None,
    ) -> int:
        """Delete the matching rows and return their count.

        ``first`` is a pre-delete callback that receives exactly those rows. Only layers containing
        their keys are rewritten, so nothing is written if no row matches. Upserts committed
        concurrently, or since the selection was made, are preserved.
        """
        with storage.short_lived_scratch():
            selection = (
                condition
                if isinstance(condition, Selection)
                else self.select(condition)
            )
            if not selection.matching:
                return 0
            deletions, replacements = [], {}
            for index in selection.holders:
                name = selection.layers[index]
                conflicts = selection.contested.filter(col("_layer") == index)
                layer_df = self._scan(name).join(conflicts, self._keys, "left")
                current_df = layer_df.filter(
                    isnull("_winner") | (col("_winner") == index)
                )
                matched_df = current_df.filter(selection.condition).select(*self.layout)
                deletions.append(
                    last_per_key(matched_df, self._keys, []) if index else matched_df
                )
                replacements[(name,)] = layer_df.filter(
                    ~coalesce("_goes", selection.condition)
                )
            if first:
                first(storage.materialize(union_all(deletions), "doomed"))
            self._replace(replacements)
        return selection.matching

    def clear(self) -> None:
        """Truncate the table without reading any data."""
        if self._manifest().layers:
            self._commit(lambda current: current._replace(layers=[]))

    def unused_paths(self) -> list[str]:
        """Return unreferenced layer paths, which housekeeping can expire while no job is writing.

        A job only removes replaced layers that it wrote itself.
        """
        active_layers = set(self._manifest().layers)
        names = storage.children(self.spark, f"{self.path}/layers")
        return [
            f"{self.path}/layers/{name}" for name in names if name not in active_layers
        ]

    def _merged(
        self, layers: list[str], lookup_keys: DataFrame | None = None
    ) -> DataFrame:
        """Merge layers, aggregating only keys in later layers; other base rows pass through."""
        scans = [self._scan(layer) for layer in layers] or [
            empty_dataframe(self.spark, self.layout)
        ]
        if lookup_keys is not None:
            scans = [
                scan.join(lookup_keys, lookup_keys.columns, "left_semi")
                for scan in scans
            ]
        if len(scans) == 1:
            return scans[0].select(*self.layout)
        base_df, *deltas = (
            scan.withColumn("_layer", lit(index)) for index, scan in enumerate(scans)
        )
        candidates = union_all(deltas)
        updated_keys = candidates.select(*self._keys)
        if self._version:
            feed_col, sequence_col = self._version
            # Unlike ``dropna``, this filter is pushed down and skips files with no sequence numbers.
            versioned_df = base_df.filter(
                col(feed_col).isNotNull() & col(sequence_col).isNotNull()
            )
            base_candidates = versioned_df.join(updated_keys, self._keys, "left_semi")
            value_cols = [
                name
                for name in self.layout
                if name not in (*self._keys, feed_col, sequence_col)
            ]
            latest_version = F.max(
                struct(sequence_col, "_layer", *value_cols)
            ).dropFields("_layer")
            candidates = (
                union_all([candidates, base_candidates])
                .repartition(*self._keys)
                .groupBy(*self._keys, feed_col)
                .agg(latest_version.alias("_best"), F.max("_layer").alias("_layer"))
                .select(*self._keys, feed_col, "_best.*", "_layer")
            )
        latest_df = last_per_key(candidates, self._keys, ["_layer"])
        unchanged_df = base_df.join(updated_keys, self._keys, "left_anti")
        return union_all([unchanged_df, latest_df]).select(*self.layout)

    def _judged(self, layers: list[str], condition: Column) -> DataFrame:
        """Return each stored row's key and ``_layer`` with ``_matches`` and ``_current`` flags.

        ``_winner`` is the layer that ``_merged`` resolves the key to, and ``_goes`` is true if that
        row matches. A key has one row per layer, so window partitions are tiny; all windows share
        one sort.
        """
        df = union_all(
            self._scan(name).withColumns({"_layer": lit(index), "_matches": condition})
            for index, name in enumerate(layers)
        ).select(*self._keys, *self._version, "_layer", "_matches")
        key_window = Window.partitionBy(*self._keys)
        layer_col = col("_layer")
        is_duplicate = (
            lag(layer_col).over(key_window.orderBy(layer_col)).eqNullSafe(layer_col)
        )
        df = df.withColumn("_repeat", is_duplicate)
        current_layer = F.max(layer_col)
        if self._version:
            feed_col, sequence_col = map(col, self._version)
            df = df.withColumn(
                "_leads",
                feed_col.eqNullSafe(max_by(feed_col, layer_col).over(key_window)),
            )
            current_layer = max_by(layer_col, struct("_leads", sequence_col, layer_col))
        current_row_matches = expr("bool_or(_current AND _matches)").over(key_window)
        has_conflict = bool_or("_matches").over(key_window) & (
            count("*").over(key_window) > 1
        )
        return (
            df.withColumn("_winner", current_layer.over(key_window))
            .withColumn(
                "_current", expr("_layer = _winner AND (_layer = 0 OR NOT _repeat)")
            )
            .withColumns({"_goes": current_row_matches, "_contested": has_conflict})
        )

    def _compact(self, layers: list[str]) -> None:
        """Compact the newest layers, adding an older one only if it is at most their total size."""
        sizes = [
            storage.size_bytes(self.spark, f"{self.path}/layers/{name}")
            for name in layers
        ]
        start = len(layers) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        try:
            self._replace(
                {tuple(layers[start:]): self._merged(layers[start:]).hint("rebalance")}
            )
        except ConcurrentRewriteError:
            return

    def _replace(self, replacements: Mapping[tuple[str, ...], DataFrame]) -> None:
        """Replace each group of consecutive layers with its new rows in one atomic commit."""
        old_layers = {name for names in replacements for name in names}
        new_layers = {names[0]: self._write(df) for names, df in replacements.items()}

        def swap_layers(current: _Manifest) -> _Manifest:
            if not old_layers <= set(current.layers):
                for name in new_layers.values():
                    self._written.pop(name).remove()
                raise ConcurrentRewriteError(
                    f"{self.path} was rewritten by another job; run again"
                )
            retained_layers = [
                name
                for name in current.layers
                if name in new_layers or name not in old_layers
            ]
            return current._replace(
                layers=[new_layers.get(name, name) for name in retained_layers]
            )

        commit_number = self._commit(swap_layers).number
        self._replaced_at |= {
            name: commit_number for name in old_layers if name in self._written
        }
        for name, replaced_at in list(self._replaced_at.items()):
            if replaced_at + GRACE_COMMITS <= commit_number:
                self._written.pop(name).remove()
                del self._replaced_at[name]

    def _write(self, rows: DataFrame) -> str:
        layer = storage.UniquePath(self.spark, f"{self.path}/layers", "layer-")
        cast_exprs = [
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.layout.items()
        ]
        rows.selectExpr(*cast_exprs).write.parquet(layer.path)
        self._written[layer.name] = layer
        return layer.name

    def _scan(self, layer: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(self.layout)).parquet(
            f"{self.path}/layers/{layer}"
        )

    def _manifest(self) -> _Manifest:
        """Return the latest manifest. Numbers are contiguous, so a galloping search finds it."""
        number, step = 0, 1
        while step:
            if storage.exists(self.spark, _manifest_path(self.path, number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if not number:
            return _Manifest(0, [], None)
        content = json.loads(
            storage.read_text(self.spark, _manifest_path(self.path, number))
        )
        return _Manifest(number, content["layers"], content["last_batch"])

    def _commit(self, update_manifest: Callable[[_Manifest], _Manifest]) -> _Manifest:
        """Publish the updated manifest under the next number, retrying on a concurrent commit."""
        metadata = {
            "columns": dict(self.layout),
            "keys": self._keys,
            "version": self._version,
        }
        while True:
            current = self._manifest()
            manifest = update_manifest(current)._replace(number=current.number + 1)
            temp_file = storage.UniquePath(
                self.spark, f"{self.path}/manifests", "_draft-"
            )
            temp_file.write_text(json.dumps(manifest._asdict() | metadata))
            if temp_file.publish(_manifest_path(self.path, manifest.number)):
                return manifest
            temp_file.remove()
