"""Tests for archive round trips and reader compatibility with Python's ``zipfile``.

All pages, records and corrupt archives are synthetic.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import random
import zipfile
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, expr

from firegrid.llm.archive_reader import read_packages, resolve_revisits
from firegrid.llm.archive_writer import write_packages
from firegrid.llm.zip_directory import ArchiveError, list_members, read_member
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, table, to_sorted_tuples

CAPTURED_AT = datetime(2026, 8, 1, tzinfo=UTC)


def pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def make_zip(members: dict[str, bytes], deflated=(), comment: bytes = b"") -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, content in members.items():
            package.writestr(
                name, content, zipfile.ZIP_DEFLATED if name in deflated else None
            )
    return buffer.getvalue()


def make_warc_record(url: str, payload: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n {url}\r\n"
    return (
        f"{header}Content-Length: {len(payload)}\r\n\r\n".encode()
        + payload
        + b"\r\n\r\n"
    )


@pytest.mark.parametrize("zip64_from", [2**31, 500, 0])
def test_reads_members_from_zip_and_zip64_archives(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    members = {
        "empty": b"",
        "é/a": b"PK\x05\x06" * 300,
        "b": b"b" * 3_000_000,
        "c": b"small",
    }
    data = make_zip(
        members, deflated=["b"], comment=b"PK\x05\x06 is no end record in a comment"
    )
    assert (b"PK\x06\x06" in data) == (zip64_from < 2**31)
    file = pa.BufferReader(data)
    assert {
        m.name: b"".join(read_member(file, m)) for m in list_members(file)
    } == members
    assert list_members(pa.BufferReader(make_zip({}))) == []


def test_rejects_corrupt_central_directory():
    data = make_zip({"a": b"content"})
    for corrupt_data in (
        b"",
        data[:-3],
        data[5:],
        data.replace(b"PK\x01\x02", b"XXXX"),
    ):
        with pytest.raises(ArchiveError):
            list_members(pa.BufferReader(corrupt_data))


def test_reads_third_party_packages_with_and_without_index(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    rng = random.Random(0)
    payloads = [
        b"",
        b"\r\n\r\nWARC/1.0\r\n",
        *(rng.randbytes(n) for n in (9, 40_000, 1_200_000)),
    ]
    records = [
        make_warc_record(f"x://{i}", payload) for i, payload in enumerate(payloads)
    ]
    gzipped = [gzip.compress(record) for record in records]
    entries = [
        {
            "filename": "a.warc.gz",
            "offset": str(len(b"".join(gzipped[:i]))),
            "length": len(record),
        }
        for i, record in enumerate(gzipped)
    ]
    index = "\n".join(
        ["!meta 0 {}", *(f"key 2026 {json.dumps(entry)}" for entry in entries * 2)]
    )
    members = {
        "archive/a.warc.gz": b"".join(gzipped),
        "i.cdx.gz": gzip.compress(index.encode()),
    }
    (tmp_path / "with index.wacz").write_bytes(make_zip(members, deflated=["i.cdx.gz"]))
    (tmp_path / "bare.zip").write_bytes(
        make_zip({"b.warc.gz": b"".join(gzipped), "c.warc": b"".join(records)})
    )
    (tmp_path / "notes.txt").write_text("no package")
    assert to_sorted_tuples(
        read_packages(spark, str(tmp_path), 50_000), "member", "url", "payload"
    ) == to_sorted_tuples(
        (member, f"x://{i}", payload)
        for member in ("archive/a.warc.gz", "b.warc.gz", "c.warc")
        for i, payload in enumerate(payloads)
    )


@pytest.mark.parametrize(
    "package",
    [
        make_zip({"a.warc": make_warc_record("x://a", b"text")}, deflated=["a.warc"]),
        make_zip({"a.warc": make_warc_record("x://a", b"text")[:-6]}),
        make_zip({"a.warc.gz": gzip.compress(make_warc_record("x://a", b"text") * 2)}),
    ],
    ids=["deflated member", "cut record", "one gzip stream"],
)
def test_unreadable_records_raise_error_with_package_name(spark, tmp_path, package):
    (tmp_path / "broken.wacz").write_bytes(package)
    with pytest.raises(PythonException, match="cannot read .*broken.wacz"):
        read_packages(spark, str(tmp_path)).collect()


def test_edge_case_pages_round_trip_with_revisits(spark, tmp_path):
    rng, duplicate_html = random.Random(1), "é" * 50
    rows = [
        (page_id, f"http://a.test/{page_id}", text)
        for page_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (20, None, generate_prose(rng, 300_000)),
        (21, "x://a b\r\nWARC-Type: no", "\r\n\r\n"),
    ]
    rows += [
        (page_id, "x://same", duplicate_html) for page_id in (31, 30, 30, 32, 32, None)
    ]
    rows += [(page_id, "x://small", "y" * 99) for page_id in (40, 41)]
    write_packages(pages(spark, rows), str(tmp_path), CAPTURED_AT, package_bytes=1500)

    projection = {
        "id": expr("bigint(headers['x-page-id'])"),
        "url": col("url"),
        "html": col("payload"),
    }
    resolved_df = resolve_revisits(read_packages(spark, str(tmp_path)), projection)
    sanitized_urls = {20: "about:blank", 21: "x://a%20b%0D%0AWARC-Type:%20no"}
    assert to_sorted_tuples(
        resolved_df, "own.id", "own.url", "original.html", "record_type", "original.id"
    ) == to_sorted_tuples(
        (page_id, sanitized_urls.get(page_id, url), (html or "").encode())
        + (("revisit", 30) if page_id in (31, 32, None) else ("response", page_id))
        for page_id, url, html in rows
    )
    assert len(package_paths := list(tmp_path.iterdir())) > 3
    for path in package_paths:
        with zipfile.ZipFile(path) as package:
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert resource["hash"].endswith(
                    hashlib.sha256(package.read(resource["path"])).hexdigest()
                )


def test_handles_empty_input(spark, tmp_path):
    write_packages(pages(spark, []), str(tmp_path), CAPTURED_AT)
    assert read_packages(spark, str(tmp_path)).collect() == []
