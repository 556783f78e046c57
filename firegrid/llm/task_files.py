"""Binary file I/O for Spark tasks on the cluster's shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from firegrid.sources import storage

STAGED_FILE_SCHEMA = "draft string, name string"


def new_output_folder(spark: SparkSession, output_dir: str) -> str:
    """Create a directory and return its URI. It must be absent or empty to prevent overwrites."""
    if storage.children(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    return storage.qualify_path(spark, storage.make_dir(spark, output_dir))


@contextmanager
def draft_file(folder_uri: str) -> Iterator[tuple[pa.NativeFile, str]]:
    """Open a hidden staging file unique to this task attempt and yield its stream and name."""
    fs, output_dir = FileSystem.from_uri(folder_uri)
    staged_name = f".{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(
        f"{output_dir}/{staged_name}", None, buffer_size=2**20
    ) as stream:
        yield stream, staged_name


def commit_staged_files(staged_df: DataFrame, folder_uri: str) -> None:
    """Run the write tasks, then rename each staged file (``draft``) to its final ``name``.

    Spark keeps the output of only one attempt per task, so failed or speculative attempts can leave
    only hidden files behind.
    """

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, output_dir = FileSystem.from_uri(folder_uri)
        for batch in batches:
            for file in batch.to_pylist():
                if not fs.get_file_info(f"{output_dir}/{file['name']}").is_file:
                    fs.move(
                        f"{output_dir}/{file['draft']}", f"{output_dir}/{file['name']}"
                    )
            yield batch

    renamed_df = storage.materialize(staged_df, "drafts").mapInArrow(
        rename, STAGED_FILE_SCHEMA
    )
    renamed_df.write.format("noop").mode("overwrite").save()


def open_seekable_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)
