"""Write web pages as WARC records in ZIP packages (WACZ), deduplicating large payloads."""

from __future__ import annotations

import hashlib
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    isnull,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    reverse,
    sha2,
    spark_partition_id,
    split,
    when,
    xxhash64,
)

from firegrid.llm.task_files import (
    STAGED_FILE_SCHEMA,
    draft_file,
    new_output_folder,
    commit_staged_files,
)
from firegrid.llm.texts import clean_text, rebatch_by_size
from firegrid.operators.hot_keys import with_key_aggregates
from firegrid.sources.storage import materialize

MIN_REVISIT_BYTES = 100
PACKAGE_BYTES = 256 * 1024 * 1024
PACKAGE_RECORDS = 200_000
PAGE_ID_HEADER = "X-Page-ID"

_WARC = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_ESCAPES = {code: f"%{code:02X}" for code in (*range(33), 127)}


def write_packages(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    package_bytes: int = PACKAGE_BYTES,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to an empty directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: pages with the smallest
    id become response records and the others become revisit records. Each package is limited to
    roughly ``package_bytes`` and includes a CDXJ index and a manifest of member digests.

    Null html becomes an empty payload, and a null or empty URL becomes ``about:blank``; spaces and
    control characters in URLs are percent-encoded. Null ids sort last. Duplicate rows each produce
    a record, and empty input produces no packages.
    """
    output_uri = new_output_folder(pages_df.sparkSession, output_dir)
    df = pages_df.select(
        col("page_id").cast("bigint"),
        coalesce(nullif(clean_text("url"), lit("")), lit("about:blank")).alias("url"),
        clean_text("html").cast("binary").alias("payload"),
    )
    df = df.withColumns(
        {"digest": sha2("payload", 256), "id_hash": xxhash64("page_id")}
    )
    revisits_df = _find_revisits(df.filter(length("payload") >= min_revisit_bytes))
    records_df = df.join(revisits_df, ["digest", "id_hash"], "left").select(
        spark_partition_id().alias("task"),
        "page_id",
        "url",
        _surt_key(col("url")).alias("index_key"),
        "digest",
        "refers_to",
        length("payload").alias("payload_bytes"),
        when(isnull("refers_to"), col("payload")).otherwise(lit(b"")).alias("payload"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_iter = (
            row
            for batch in rebatch_by_size(batches, "payload")
            for row in batch.to_pylist()
        )
        for package_index, first_row in enumerate(row_iter):
            filename = f"part-{first_row['task']:06d}-{package_index:04d}.wacz"
            with draft_file(output_uri) as (file, staged_path), zipfile.ZipFile(
                file, "w"
            ) as package:
                _fill_package(
                    package,
                    chain([first_row], row_iter),
                    captured_at.astimezone(UTC),
                    package_bytes,
                )
            yield pa.record_batch({"draft": [staged_path], "name": [filename]})

    commit_staged_files(
        records_df.mapInArrow(write_partition, STAGED_FILE_SCHEMA), output_uri
    )


def _find_revisits(df: DataFrame) -> DataFrame:
    """Return the ``digest`` and ``id_hash`` of pages that duplicate the ``refers_to`` payload."""
    digests_df = materialize(df.select("digest", "id_hash", "page_id"), "digests")
    aggregates = {"refers_to": F.min("page_id"), "pages": count("*")}
    duplicates_df = with_key_aggregates(
        digests_df, "digest", "id_hash", aggregates, "pages > 1"
    )
    duplicates_df = duplicates_df.filter("NOT page_id <=> refers_to").select(
        "digest", "id_hash", "refers_to"
    )
    return materialize(duplicates_df.distinct(), "revisits")


def _surt_key(url: Column) -> Column:
    """Build the URL's SURT sort key: the host labels reversed, then the path and query."""
    host, path_and_query = (
        regexp_extract(lower(url), r"^(?:\w+://)?([^/?#]*)([^#]*)", group)
        for group in (1, 2)
    )
    return concat(
        array_join(reverse(split(host, r"\.")), ","), lit(")"), path_and_query
    )


def _fill_package(
    package: zipfile.ZipFile,
    pages: Iterator[dict],
    captured_at: datetime,
    package_bytes: int,
) -> None:
    """Write pages up to the size or record limit, then add the index and manifest."""
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    index_timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index_lines = []
    offset = 0
    warc_digest = hashlib.sha256()
    with package.open(zipfile.ZipInfo(_WARC), "w", force_zip64=True) as warc:
        for page in pages:
            url = page["url"].translate(_ESCAPES)
            record = zlib.compress(
                _serialize_record(page, url, warc_date),
                level=1,
                wbits=zlib.MAX_WBITS | 16,
            )
            entry = {
                "url": url,
                "digest": f"sha256:{page['digest']}",
                "mime": "text/html" if page["refers_to"] is None else "warc/revisit",
                "status": 200,
                "filename": _WARC.rpartition("/")[2],
                "offset": offset,
                "length": len(record),
            }
            index_lines.append(
                f"{page['index_key'].translate(_ESCAPES)} {index_timestamp} {json.dumps(entry)}\n"
            )
            warc_digest.update(record)
            offset += warc.write(record)
            if offset >= package_bytes or len(index_lines) >= PACKAGE_RECORDS:
                break
    index = "".join(sorted(index_lines)).encode()
    package.writestr(zipfile.ZipInfo(_INDEX), index, zipfile.ZIP_DEFLATED)
    members = (_WARC, warc_digest, offset), (_INDEX, hashlib.sha256(index), len(index))
    resources = [
        {"name": path.rpartition("/")[2], "path": path}
        | {"hash": f"sha256:{digest.hexdigest()}", "bytes": size}
        for path, digest, size in members
    ]
    manifest = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    package.writestr(zipfile.ZipInfo("datapackage.json"), json.dumps(manifest))


def _serialize_record(page: dict, url: str, warc_date: str) -> bytes:
    content_block = (
        _HTTP_HEADER_TEMPLATE.format(page["payload_bytes"]).encode() + page["payload"]
    )
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(content_block),
    }
    if page["refers_to"] is not None:
        headers["WARC-Type"], headers["WARC-Profile"] = "revisit", _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(page["refers_to"], page["digest"])
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{header_text}\r\n".encode() + content_block + b"\r\n\r\n"


def _record_id(page_id: int | None, digest: str) -> str:
    """Derive a deterministic id, so a revisit can reference a record written by another task."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"
