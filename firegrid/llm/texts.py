"""Helpers for preparing text columns for Python tasks and processing them as byte arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

CHUNK_BYTES = 2 * 1024 * 1024

_IS_WORD_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


class Words(NamedTuple):
    """Flattened words of a batch of texts. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def clean_text(text_col: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(col(text_col).cast("string"), lit("")))


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], *columns: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly into chunks of about ``size`` bytes of text to bound task memory."""
    for batch in batches:
        offsets = counts_to_offsets(
            sum(pc.binary_length(batch[name]).to_numpy() + 1 for name in columns)
        )
        chunk_idx = offsets[:-1] * max(1, round(offsets[-1] / size)) // offsets[-1]
        starts = np.flatnonzero(np.diff(chunk_idx, prepend=-1))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_slices(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Slice ``data`` at the given element offsets into a binary array without copying it."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, offset_buffer, pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_idx = np.repeat(np.arange(len(counts)), counts)
    return run_idx, np.arange(len(run_idx)) - counts_to_offsets(counts)[run_idx]


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def digest(values: np.ndarray) -> bytes:
    """Return a 128-bit hash of an array's bytes."""
    return blake2b(values, digest_size=16).digest()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-mixed 64-bit values with the SplitMix64 finaliser."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Hash every run of ASCII letters, digits and non-ASCII characters in the texts."""
    in_word = np.frombuffer(data.tobytes().translate(_IS_WORD_BYTE), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    # Read words in 8-byte blocks through a strided view with a uint64 at every byte offset.
    blocks = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_block(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return splitmix64(
            (blocks[pos] & _LOW_BYTE_MASKS.take(remaining, mode="clip"))
            ^ splitmix64(remaining)
        )

    hashes = hash_block(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    word_idx, block_idx = expand_runs((lengths[long_words] - 1) // 8)
    word_idx = long_words[word_idx]
    n_read = 8 * (block_idx + 1)
    np.add.at(
        hashes,
        word_idx,
        hash_block(starts[word_idx] + n_read, lengths[word_idx] - n_read),
    )
    return Words(hashes, starts, lengths, np.searchsorted(starts, offsets))


def hash_ngrams(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the ``size``-word n-gram starting at each position. Trailing n-grams are truncated."""
    ngrams = np.zeros_like(word_hashes)
    for offset, multiplier in enumerate(splitmix64(np.arange(size)) | np.uint64(1)):
        shifted = word_hashes[offset:]
        ngrams[: len(shifted)] += shifted * multiplier
    return splitmix64(ngrams)
