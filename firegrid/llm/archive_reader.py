"""Read WARC records directly from ZIP packages (WACZ), without extracting them.

Reading takes three Spark stages: list each package's members from its central directory, convert
the indexes to byte ranges, and read those ranges. Ranges are partitioned by package and offset, so
even a single large package is read in parallel.
"""

from __future__ import annotations

import json
import posixpath
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, struct, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firegrid.llm.task_files import open_seekable_file
from firegrid.llm.zip_directory import (
    READ_BYTES,
    STORED,
    ArchiveError,
    Member,
    list_members,
    read_member,
    read_range,
)
from firegrid.operators.hot_keys import with_key_aggregates
from firegrid.sources import storage

TASK_BYTES = 8 * 1024 * 1024
_GZIP_WBITS = zlib.MAX_WBITS | 16
_READ_CHUNK_BYTES = 16 * 1024
_ROWS_PER_BATCH = 256
_HEADER_TERMINATOR = b"\r\n\r\n"

_MEMBER_SCHEMA = "struct<name: string, method: int, start: bigint, size: bigint>"
_RANGE_SCHEMA = "package string, member string, start bigint, size bigint"
_RECORD_SCHEMA = (
    f"{_RANGE_SCHEMA}, record_type string, record_id string, url string, headers map<string, string>, "
    "http_head string, payload binary"
)


def read_packages(
    spark: SparkSession, path: str, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Read the ``.wacz`` or ``.zip`` packages at ``path`` into one row per WARC record.

    Columns are ``package``, ``member``, byte ``start`` and ``size``, ``record_type``,
    ``record_id``, ``url``, all WARC ``headers`` with lower-case keys, ``http_head`` if present,
    and the raw ``payload``, which is empty for a revisit.

    WARC members must use the ZIP STORED method and be uncompressed or gzipped per record. If a
    package has CDXJ indexes, their entries are deduplicated and read; otherwise it is fully
    scanned. The result is empty if there are no packages. A corrupt package fails the job with an
    error that names it.
    """
    files_df = spark.read.format("binaryFile").option("pathGlobFilter", "*.{wacz,zip}")
    files_df = files_df.load(storage.require_path(spark, path, "archives"))
    packages_df = files_df.selectExpr("_metadata.file_path AS package")
    work_units_df = _map_by_package(
        packages_df,
        _plan_work_units,
        f"package string, index {_MEMBER_SCHEMA}, warcs array<{_MEMBER_SCHEMA}>",
    )
    total_bytes = files_df.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // task_bytes
    )
    ranges_df = _map_by_package(
        work_units_df.repartition(num_partitions), _locate_records, _RANGE_SCHEMA
    )
    ranges_df = ranges_df.withColumn(
        "stretch", expr(f"start DIV {max(1, task_bytes // 8)}")
    )
    ranges_df = (
        ranges_df.repartition(num_partitions, "package", "stretch")
        .distinct()
        .drop("stretch")
    )
    return _map_by_package(
        ranges_df.sortWithinPartitions("package", "start"),
        _read_records,
        _RECORD_SCHEMA,
    )


def resolve_revisits(records_df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Resolve each record to the original record that stores its payload.

    Returns ``record_type`` and two structs of ``columns``: ``own`` and ``original``. They are equal
    except for revisits, where ``original`` comes from the referenced record and is null if that
    record is missing. Payloads are not shuffled.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    source_id = when(is_revisit, col("headers")["warc-refers-to"]).otherwise(
        col("record_id")
    )
    df = records_df.select(
        "record_type",
        source_id.alias("source"),
        xxhash64("package", "start").alias("place"),
        struct(*(column.alias(name) for name, column in columns.items())).alias("own"),
    )
    aggregates = {
        "original": F.min(when(~is_revisit, col("own"))),
        "used": bool_or(is_revisit),
    }
    df = storage.materialize(df, "records")
    df = with_key_aggregates(df, "source", "place", aggregates, "used", "left")
    original = when(is_revisit, col("original")).otherwise(col("own"))
    return df.select("record_type", "own", original.alias("original"))


def _map_by_package(
    df: DataFrame,
    func: Callable[[pa.NativeFile, Iterable[dict]], Iterator[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to consecutive rows with the same ``package``, opening it once per group."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (row for batch in batches for row in batch.to_pylist())
        for package, package_rows in groupby(input_rows, itemgetter("package")):
            try:
                with open_seekable_file(package) as file:
                    for output_rows in batched(
                        func(file, package_rows), _ROWS_PER_BATCH
                    ):
                        yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)
            except (ValueError, KeyError, zlib.error) as error:
                raise ArchiveError(f"cannot read {package}: {error!r}") from error

    return df.mapInArrow(process_partition, schema_ddl)


def _plan_work_units(file: pa.NativeFile, packages: Iterable[dict]) -> Iterator[dict]:
    """Yield one work unit per index, or one per WARC member if there are no indexes."""
    members = list_members(file)
    warcs = [
        member for member in members if member.name.endswith((".warc", ".warc.gz"))
    ]
    if compressed_names := [warc.name for warc in warcs if warc.method != STORED]:
        raise ArchiveError(
            f"{compressed_names[0]} is compressed as a whole, so its records have no ranges"
        )
    index_suffixes = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
    units = [(index, warcs) for index in members if index.name.endswith(index_suffixes)]
    for package in packages:
        for index, unit_warcs in units or [(None, [warc]) for warc in warcs]:
            yield package | {"index": index, "warcs": unit_warcs}


def _locate_records(file: pa.NativeFile, units: Iterable[dict]) -> Iterator[dict]:
    for unit in units:
        warcs = [Member(**warc) for warc in unit["warcs"]]
        index = unit["index"] and Member(**unit["index"])
        for warc, offset, size in (
            _read_index_ranges(file, index, warcs)
            if index
            else _scan_warc_ranges(file, *warcs)
        ):
            if not 0 <= offset < offset + size <= warc.size:
                raise ArchiveError(f"a record lies outside {warc.name}")
            byte_range = {
                "member": warc.name,
                "start": warc.start + offset,
                "size": size,
            }
            yield {"package": unit["package"], **byte_range}


def _read_index_ranges(
    file: pa.NativeFile, index: Member, warcs: list[Member]
) -> Iterator[tuple[Member, int, int]]:
    warcs_by_name = {posixpath.basename(warc.name): warc for warc in warcs}
    chunks, partial_line = read_member(file, index), b""
    if index.name.endswith(".gz"):
        chunks = (text for text, _ in _gunzip(chunks))
    for chunk in chain(chunks, [b"\n"]):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        for line in lines:
            if line.strip() and not line.startswith(b"!"):
                entry = json.loads(line.split(b" ", 2)[-1])
                warc = warcs_by_name[posixpath.basename(entry["filename"])]
                yield warc, int(entry["offset"]), int(entry["length"])


def _scan_warc_ranges(
    file: pa.NativeFile, warc: Member
) -> Iterator[tuple[Member, int, int]]:
    offset = 0
    if warc.name.endswith(".gz"):
        for end in (end for _, end in _gunzip(read_member(file, warc)) if end):
            yield warc, offset, end - offset
            offset = end
        return
    while offset < warc.size:
        read_size, buffer = _READ_CHUNK_BYTES, b""
        while _HEADER_TERMINATOR not in buffer and len(buffer) < min(
            READ_BYTES, warc.size - offset
        ):
            buffer = read_range(
                file, warc.start + offset, min(read_size, warc.size - offset)
            )
            read_size *= 8
        headers, header_size = _parse_headers(buffer)
        size = header_size + int(headers["content-length"]) + len(_HEADER_TERMINATOR)
        yield warc, offset, size
        offset += size


def _gunzip(chunks: Iterable[bytes]) -> Iterator[tuple[bytes, int | None]]:
    """Decompress concatenated gzip streams, pairing each stream's last chunk with its end offset."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    bytes_read = 0
    stream_end = 0
    for chunk in chunks:
        for offset in range(0, len(chunk), _READ_CHUNK_BYTES):
            data = chunk[offset : offset + _READ_CHUNK_BYTES]
            bytes_read += len(data)
            while data:
                content = decompressor.decompress(data)
                data = decompressor.unused_data
                if decompressor.eof:
                    decompressor = zlib.decompressobj(_GZIP_WBITS)
                    stream_end = bytes_read - len(data)
                    yield content, stream_end
                else:
                    yield content, None
    if stream_end != bytes_read:
        raise ArchiveError("a gzip stream is cut off")


def _read_records(file: pa.NativeFile, ranges: Iterable[dict]) -> Iterator[dict]:
    """Read records from sorted byte ranges, buffering ahead so nearby records share one read."""
    buffer, buffer_start = b"", 0
    for byte_range in ranges:
        start = byte_range["start"]
        size = byte_range["size"]
        if start + size > buffer_start + len(buffer):
            read_ahead = min(READ_BYTES, file.size() - start)
            buffer = read_range(file, start, max(size, read_ahead))
            buffer_start = start
        data = buffer[start - buffer_start : start - buffer_start + size]
        is_gzipped = byte_range["member"].endswith(".gz")
        yield byte_range | _parse_record(
            zlib.decompress(data, _GZIP_WBITS) if is_gzipped else data
        )


def _parse_headers(data: bytes) -> tuple[dict[str, str], int]:
    end = data.find(_HEADER_TERMINATOR)
    if end < 0 or not data.startswith(b"WARC/"):
        raise ArchiveError("a record has no WARC header")
    unfolded = (
        data[:end].decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, end + len(
        _HEADER_TERMINATOR
    )


def _parse_record(data: bytes) -> dict:
    headers, header_size = _parse_headers(data)
    content_length = int(headers["content-length"])
    http_head = None
    payload = data[header_size : header_size + content_length]
    if len(payload) != content_length:
        raise ArchiveError("a record is shorter than its header says")
    if data[header_size + content_length :].strip():
        raise ArchiveError("several records share one range or gzip stream")
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_head, _, payload = payload.partition(_HEADER_TERMINATOR)
        http_head = raw_http_head.decode("latin-1")
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "http_head": http_head,
        "payload": payload,
    }
