"""Path utilities for Hadoop-compatible file systems, and scratch space on shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"
LOW_RESOURCE_CONF = {
    # Otherwise shuffle files from every stage of a long job accumulate until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python is held in several copies outside the executor's heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
ROWS_PER_RANGE = 1_000_000

# Logical plan nodes that need neither a shuffle nor Python, and so are cheap to recompute.
_SCAN_PLAN_NODES = {
    *("LogicalRelation", "InMemoryRelation", "LocalRelation", "Range"),
    *("Project", "Filter", "Generate", "Union"),
}
# Nothing depends on a scratch table's _SUCCESS marker.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

_scoped_temp_paths: ContextVar[list[UniquePath] | None] = ContextVar(
    "short_lived", default=None
)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return the path, or raise ``FileNotFoundError`` with ``description`` if it is missing."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{description} not found at {path}")
    return path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that resolves identically on every node and outside Spark."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_input_files(df: DataFrame) -> Sequence[str]:
    """Like ``inputFiles``, but fetch each path from the JVM lazily."""
    return df._jdf.inputFiles()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate, which is usually too low for data on disk."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def make_dir(spark: SparkSession, path: str) -> str:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def set_modification_time(spark: SparkSession, path: str, epoch_ms: int) -> None:
    """Set a file's modification time, which file stream sources use to order their input."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.setTimes(hadoop_path, epoch_ms, -1)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class UniquePath:
    """A newly generated, unique path under ``parent``.

    Only data written to such a path can be published or removed, so the library never deletes a
    caller-supplied path or the output of an earlier run.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file at this path."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def publish(self, target: str) -> bool:
        """Atomically rename to ``target``. Return False without renaming if it already exists."""
        fs, source_path = _get_fs_and_path(self._spark, self.path)
        _, target_path = _get_fs_and_path(self._spark, target)
        fs.mkdirs(target_path.getParent())
        if not fs.exists(target_path) and fs.rename(source_path, target_path):
            return True
        if not fs.exists(target_path):
            raise OSError(f"could not rename {self.path} to {target}")
        return False

    def remove(self) -> None:
        """Delete this path recursively."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Create a directory at this path that is deleted when the Spark application exits."""
        fs, hadoop_path = _get_fs_and_path(
            self._spark, make_dir(self._spark, self.path)
        )
        fs.deleteOnExit(hadoop_path)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which all executors can access.

    Only local sessions, which run on a single machine, fall back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.partition("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            f"set {SHARED_DIR_CONF_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="firegrid-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty scratch directory on shared storage.

    It is deleted when the enclosing ``short_lived_scratch`` block ends, or else on application exit.
    """
    scratch_dir = UniquePath(spark, get_shared_dir(spark), f"firegrid-{label}-")
    if (scoped_paths := _scoped_temp_paths.get()) is None:
        scratch_dir.remove_at_exit()
    else:
        scoped_paths.append(scratch_dir)
    return make_dir(spark, scratch_dir.path)


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created inside the block."""
    scoped_paths: list[UniquePath] = []
    token = _scoped_temp_paths.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_temp_paths.reset(token)
        for scratch_dir in scoped_paths:
            scratch_dir.remove()


@contextmanager
def frugal(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the ``LOW_RESOURCE_CONF`` settings that the session has not already set."""
    unset_keys = [key for key in LOW_RESOURCE_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, LOW_RESOURCE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def materialize(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write the DataFrame to a scratch table and return a scan of that table.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer the
    actual data size, so it broadcasts the table only if it is small.
    """
    path = f"{create_scratch_dir(df.sparkSession, label)}/rows"
    with frugal(df.sparkSession):
        df.write.options(**_NO_SUCCESS_MARKER_OPTIONS).parquet(
            path, compression=compression
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_unless_scan(df: DataFrame, label: str) -> DataFrame:
    """Rows that are cheap to read several times: a plain scan as it is, anything else stored."""
    pending_nodes = [df._jdf.queryExecution().optimizedPlan()]
    while pending_nodes:
        node = pending_nodes.pop()
        if node.nodeName() not in _SCAN_PLAN_NODES:
            return materialize(df, label)
        pending_nodes += map(node.children().apply, range(node.children().size()))
    return df


def repartition_sorted_ranges(
    df: DataFrame, *sort_cols: str, rows: int | None = None
) -> DataFrame:
    """Range-partition a materialized table into equal, sorted partitions, at least one per core.

    Use this when rows cost far more to process than adaptive query execution would infer from their
    size. Pass the row count as ``rows`` to avoid a ``count()``.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        num_cores, (df.count() if rows is None else rows) // ROWS_PER_RANGE
    )
    return df.repartitionByRange(num_partitions, *sort_cols).sortWithinPartitions(
        *sort_cols
    )
