"""Count tokens by section or field, tokenizing each full document once.

Tokens can cross section boundaries, so tokenizing sections separately would not match what a model
sees. Instead, token character spans are range-joined with section spans. A token that overlaps
several sections is assigned to one by an allocation rule, so the counts sum to the document total.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, length, lit

from firegrid.llm import texts
from firegrid.llm.tokenizer import CHUNK_BYTES, Tokenizer

# How to assign a token that spans several sections: to the section with the largest character
# overlap (ties go to the first), the section where it starts, or the section where it ends.
ALLOCATION_RULES = ("overlap", "start", "end")

_COUNTS_SCHEMA = (
    "id bigint, section_no bigint, start_char bigint, end_char bigint, n_tokens bigint, "
    "n_crossing bigint, doc_tokens bigint"
)


def count_tokens_by_section(
    docs: DataFrame,
    tokenizer: Tokenizer,
    boundary: str = r"\n\s*",
    rule: str = "overlap",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Count tokens per document section, where a section ends after each ``boundary`` match.

    Returns one row per section with the id, ``section_no`` (zero-based), ``start_char`` and
    ``end_char`` (code points, end exclusive), ``n_tokens``, ``n_crossing`` (tokens that also
    overlap another section, wherever they are assigned) and ``doc_tokens``. The vocabulary must be
    byte-level.

    Null or empty text produces one empty section. Duplicate rows and null ids are counted like any
    other row, and empty input produces an empty result.
    """
    pattern = re.compile(boundary)

    def get_section_lengths(chunk: pa.RecordBatch) -> list[np.ndarray]:
        lengths = []
        for text in chunk["text"].to_pylist():
            ends = (match.end() for match in pattern.finditer(text))
            lengths.append(
                np.diff([0, *(end for end in ends if 0 < end < len(text)), len(text)])
            )
        return lengths

    df = docs.select(col(id_col).alias("id"), texts.clean_text(text_col).alias("text"))
    return _count_tokens(df, tokenizer, get_section_lengths, rule).withColumnRenamed(
        "id", id_col
    )


def count_tokens_by_field(
    docs: DataFrame,
    tokenizer: Tokenizer,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "overlap",
    id_col: str = "doc_id",
) -> DataFrame:
    """Like ``count_tokens_by_section``, but for several columns concatenated with ``separator``.

    Each field is one section, named in the ``field`` column, and includes its trailing separator.
    Null fields are treated as empty.
    """
    parts = [concat(texts.clean_text(name), lit(separator)) for name in fields[:-1]]
    parts.append(texts.clean_text(fields[-1]))
    df = docs.select(
        col(id_col).alias("id"),
        concat(*parts).alias("text"),
        array(*map(length, parts)).alias("lengths"),
    )
    counts = _count_tokens(
        df, tokenizer, lambda chunk: chunk["lengths"].to_pylist(), rule
    )
    field_name = lit(list(fields))[col("section_no").cast("int")]
    return counts.withColumn("field", field_name).withColumnRenamed("id", id_col)


def _count_tokens(
    df: DataFrame,
    tokenizer: Tokenizer,
    get_section_lengths: Callable[[pa.RecordBatch], list],
    rule: str,
) -> DataFrame:
    """Count tokens per section with one sorted range join per chunk of concatenated documents."""
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"the rule must be one of {', '.join(ALLOCATION_RULES)}")
    token_bytes = tokenizer.token_bytes()

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in texts.rebatch_by_size(batches, "text", size=CHUNK_BYTES):
            ids, token_offsets = tokenizer.encode(chunk["text"])
            starts, ends = _character_spans(
                texts.flatten_bytes(chunk["text"])[0], token_bytes[ids]
            )
            lengths = get_section_lengths(chunk)
            doc_idx, section_no = texts.expand_runs(
                np.array([len(sizes) for sizes in lengths])
            )
            section_offsets = texts.counts_to_offsets(np.concatenate(lengths))
            doc_start = section_offsets[:-1][section_no == 0][doc_idx]
            n_tokens, n_crossing = allocate_tokens(starts, ends, section_offsets, rule)
            yield pa.record_batch(
                {
                    "id": chunk["id"].cast(pa.int64()).take(doc_idx),
                    "section_no": section_no,
                    "start_char": section_offsets[:-1] - doc_start,
                    "end_char": section_offsets[1:] - doc_start,
                    "n_tokens": n_tokens,
                    "n_crossing": n_crossing,
                    "doc_tokens": np.diff(token_offsets)[doc_idx],
                }
            )

    return df.mapInArrow(count_tokens, _COUNTS_SCHEMA)


def _character_spans(
    data: np.ndarray, token_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's character span, including partially covered multibyte characters."""
    cumulative_chars = np.cumsum(data & 0xC0 != 0x80, dtype=np.int32)
    byte_offsets = texts.counts_to_offsets(token_bytes)
    return (
        cumulative_chars[byte_offsets[:-1]] - 1,
        cumulative_chars[byte_offsets[1:] - 1],
    )


def allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, section_offsets: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of assigned tokens and boundary-crossing tokens for each section."""
    assignments = np.searchsorted(section_offsets, starts, side="right") - 1
    crossing = np.flatnonzero(ends > section_offsets[assignments + 1])
    starts = starts[crossing]
    ends = ends[crossing]
    first_section = assignments[crossing]
    token_idx, position = texts.expand_runs(
        np.searchsorted(section_offsets, ends) - first_section
    )
    section_idx = first_section[token_idx] + position
    overlap = np.minimum(ends[token_idx], section_offsets[section_idx + 1])
    overlap -= np.maximum(starts[token_idx], section_offsets[section_idx])
    sort_key = {"overlap": -overlap, "start": position, "end": -position}[rule]
    assignments[crossing] = section_idx[np.lexsort((sort_key, token_idx))][
        position == 0
    ]
    n_sections = len(section_offsets) - 1
    n_crossing = np.bincount(section_idx[overlap > 0], minlength=n_sections)
    return np.bincount(assignments, minlength=n_sections), n_crossing
