"""Start, resume and stop streaming queries."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from firegrid.sources import storage
from firegrid.sources.keyed_table import KeyedTable
from firegrid.sources.topics import BatchLimit

BatchHandler = Callable[[DataFrame, str], object]
"""Callback that takes a micro-batch and its label, which is stable across retries."""


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint, trigger and batch size settings for a stream.

    Without ``interval_s`` a job uses its default trigger, usually as fast as possible. ``drain``
    processes all available input and then stops. ``fresh`` discards existing checkpoints and state:
    it starts a new *run* in the ``progress`` directory, and earlier runs are never read again.
    """

    progress: str
    interval_s: float | None = None
    drain: bool = False
    fresh: bool = False
    limit: BatchLimit = field(default_factory=BatchLimit)
    run: str | None = None

    def stage(self, name: str) -> StreamSettings:
        """Return a copy for one stage of a job, with its own ``progress`` subdirectory."""
        return replace(self, progress=f"{self.progress}/{name}")

    def pinned(self, spark: SparkSession) -> StreamSettings:
        """Return settings with ``run`` resolved, if unset, to the latest run or a new one.

        Run names are unique, so batch labels never collide across streams.
        """
        if self.run:
            return self
        runs = [
            name
            for name in storage.children(spark, self.progress)
            if name.startswith("run-")
        ]
        if runs and not self.fresh:
            return replace(self, run=runs[-1])
        run_number = int(runs[-1].split("-")[1]) + 1 if runs else 1
        return replace(self, run=f"run-{run_number:06d}-{uuid.uuid4().hex[:12]}")

    def state_path(self, name: str) -> str:
        """Return the path of the named checkpoint or state directory in the pinned run."""
        return f"{self.progress}/{self.run}/{name}"


def start_stream(
    df: DataFrame,
    handler: BatchHandler,
    settings: StreamSettings,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handler``, resuming from its checkpoint.

    Scratch tables created by ``handler`` are removed after each batch.
    """
    settings = settings.pinned(df.sparkSession)
    checkpoint = settings.state_path("checkpoint")
    may_be_retry = output_mode == "update" and storage.exists(
        df.sparkSession, checkpoint
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal may_be_retry
        with storage.short_lived_scratch():
            # Sinks skip batches they already committed, but aggregations save state only when
            # the batch is evaluated. Only the first batch after a restart can be such a retry.
            if may_be_retry:
                batch_df, may_be_retry = (
                    storage.materialize(batch_df, "first-batch"),
                    False,
                )
            handler(batch_df, f"{settings.run}-batch-{batch_id:012d}")

    writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    if settings.drain:
        writer = writer.trigger(availableNow=True)
    elif settings.interval_s:
        writer = writer.trigger(
            processingTime=f"{int(settings.interval_s * 1000)} milliseconds"
        )
    return writer.option("checkpointLocation", checkpoint).start()


def start_upsert_stream(
    df: DataFrame, path: str, keys: Sequence[str], settings: StreamSettings
) -> StreamingQuery:
    """Start upserting a streaming aggregation into a keyed table, writing only updated rows."""
    table = KeyedTable(df.sparkSession, path, dict(df.dtypes), keys).create()
    return start_stream(
        df,
        lambda batch_df, batch_label: table.upsert(batch_df, batch_label, unique=True),
        settings,
        "update",
    )


def run_stages(
    stages: Sequence[Callable[[], StreamingQuery]],
    drain: bool,
    stop: Event | None = None,
) -> None:
    """Run chained streaming queries until ``stop`` is set or one fails, then stop them all.

    With ``drain``, stages run sequentially, since each stops after the available upstream output.
    """
    stop, queries = stop or Event(), []
    try:
        for stage_number, start_stage in enumerate(stages, 1):
            if stop.is_set():
                break
            queries.append(start_stage())
            if drain or stage_number == len(stages):
                monitored = queries[-1:] if drain else queries
                while not (
                    stop.is_set()
                    or any(query.awaitTermination(1) for query in monitored)
                ):
                    continue
    finally:
        for query in queries:
            query.stop()
