"""Locate the members of a ZIP or ZIP64 file from its central directory, using only range reads."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
READ_BYTES = 1024 * 1024


class _RecordFormat(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)


# ZIP record signatures and struct layouts. Unused fields are skipped.
_END = _RecordFormat(b"PK\x05\x06", "<12xIIH")
_ZIP64_LOCATOR = _RecordFormat(b"PK\x06\x07", "<8xQ4x")
_ZIP64_END = _RecordFormat(b"PK\x06\x06", "<40xQQ")
_DIRECTORY_ENTRY = _RecordFormat(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordFormat(b"PK\x03\x04", "<26xHH")
_ZIP64_FIELD = 1
_SEE_ZIP64 = 0xFFFFFFFF
_ENCRYPTED = 1
_UTF8_NAME = 0x800
_MAX_COMMENT = 0xFFFF


class ArchiveError(ValueError):
    """Raised when an archive is malformed or unsupported."""


class Member(NamedTuple):
    """A file in the archive and the byte range that holds its data."""

    name: str
    method: int
    start: int
    size: int


def list_members(file: pa.NativeFile) -> list[Member]:
    """List the archive's members in central directory order."""
    size, offset = _find_central_directory(file)
    directory = read_range(file, offset, size)
    pos = 0
    members = []
    while pos < size:
        fields = _unpack(_DIRECTORY_ENTRY, directory, pos)
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = fields
        if flags & _ENCRYPTED:
            raise ArchiveError("a member is encrypted")
        pos += _DIRECTORY_ENTRY.size + name_size
        name = directory[pos - name_size : pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        _, compressed_size, header_offset = _resolve_zip64_values(
            (uncompressed_size, compressed_size, header_offset),
            directory[pos : pos + extra_size],
        )
        pos += extra_size + comment_size
        # The local header repeats the name and has its own extra fields.
        start = (
            header_offset
            + _LOCAL_HEADER.size
            + sum(_read_record(file, _LOCAL_HEADER, header_offset))
        )
        members.append(Member(name, method, start, compressed_size))
    return members


def read_range(file: pa.NativeFile, start: int, size: int) -> bytes:
    """Read exactly ``size`` bytes at ``start``, raising ``ArchiveError`` if out of bounds."""
    if start < 0 or start + size > file.size():
        raise ArchiveError("a range lies outside the file")
    return file.read_at(size, start)


def read_member(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield a member's decompressed content in chunks of at most ``READ_BYTES``."""
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(f"{member.name} is neither stored nor deflated")
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    for offset in range(0, member.size, READ_BYTES):
        data = read_range(
            file, member.start + offset, min(READ_BYTES, member.size - offset)
        )
        if member.method == STORED:
            yield data
            continue
        while chunk := decompressor.decompress(data, READ_BYTES):
            yield chunk
            data = decompressor.unconsumed_tail


def _find_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Read the central directory's size and offset from the end of central directory record.

    A candidate record is only accepted if its comment ends exactly at the end of the file.
    """
    tail_start = max(0, file.size() - _END.size - _MAX_COMMENT)
    tail = read_range(file, tail_start, file.size() - tail_start)
    pos = len(tail) - _END.size + 1
    while (
        pos > 0
        and (pos := tail.rfind(_END.signature, 0, pos + len(_END.signature) - 1)) >= 0
    ):
        size, offset, comment_size = _unpack(_END, tail, pos)
        if pos + _END.size + comment_size != len(tail):
            continue
        locator_offset = tail_start + pos - _ZIP64_LOCATOR.size
        if (
            locator_offset >= 0
            and read_range(file, locator_offset, 4) == _ZIP64_LOCATOR.signature
        ):
            return _read_record(
                file, _ZIP64_END, *_read_record(file, _ZIP64_LOCATOR, locator_offset)
            )
        return size, offset
    raise ArchiveError("there is no ZIP directory")


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace overflowed 32-bit values, in order, with those from the ZIP64 extra field."""
    overflow_count = values.count(_SEE_ZIP64)
    while overflow_count and len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_FIELD and 8 * overflow_count <= size <= len(extra) - 4:
            zip64_values = iter(struct.unpack_from(f"<{overflow_count}Q", extra, 4))
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        extra = extra[4 + size :]
    return list(values)


def _read_record(file: pa.NativeFile, record: _RecordFormat, start: int) -> tuple:
    return _unpack(record, read_range(file, start, record.size), 0)


def _unpack(record: _RecordFormat, data: bytes, offset: int) -> tuple:
    if not data.startswith(record.signature, offset) or offset + record.size > len(
        data
    ):
        raise ArchiveError("the ZIP directory is damaged")
    return struct.unpack_from(record.layout, data, offset)
