"""Tests that sequence packing respects all limits and preserves every example."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pytest

from firegrid.llm.packing import (
    Limits,
    assemble_sequences,
    chunk_examples,
    pack_pieces,
    place,
)
from firegrid.llm.queries import (
    BYTE_VOCABULARY,
    INSTRUCTION_LIMITS,
    PACKING_VOCABULARY,
    pack_documents,
    packed_documents,
    packed_instructions,
)
from firegrid.llm.tables import read_table
from firegrid.llm.tokenizer import Tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_tokenizer,
    generate_prose,
    table,
    to_sorted_tuples,
)


def group_by_sequence(pieces: list) -> dict[int, list]:
    """Group pieces by sequence ID in offset order, asserting that they are contiguous."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    return sequences


def test_packs_sample_corpus_losslessly_with_high_utilization(spark, sample_data):
    reference = load_reference_tokenizer(PACKING_VOCABULARY, plain_specials=False)
    docs_df = read_table(spark, sample_data, "documents")
    expected = []
    for row in docs_df.collect():
        ids = np.array(
            [*reference.encode(row.text, add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(ids), 4096):
            piece = ids[start : start + 4096]
            expected.append(
                (row.doc_id, start, len(piece), zlib.crc32(piece), len(ids))
            )
    pieces = packed_documents(spark, sample_data).collect()
    assert to_sorted_tuples(piece[:5] for piece in pieces) == to_sorted_tuples(expected)
    lengths = [
        sum(piece.length for piece in seq) for seq in group_by_sequence(pieces).values()
    ]
    assert max(lengths) <= 4096 and sum(lengths) > 0.99 * 4096 * len(lengths)
    assert to_sorted_tuples(pack_documents(docs_df.repartition(3))) == to_sorted_tuples(
        pieces
    )


def test_packed_instructions_respect_all_limits_and_round_trip(spark):
    # Synthetic prompts and responses.
    rng = random.Random(0)
    limits = Limits(tokens=128, segments=5, loss_tokens=64)
    sizes = [
        (rng.choice([0, 2, 20, 70]), rng.choice([0, 1, 3, 12, 40])) for _ in range(300)
    ]
    rows = [
        (i, generate_prose(rng, prompt_len), generate_prose(rng, response_len))
        for i, (prompt_len, response_len) in enumerate(sizes)
    ]
    rows += [(i, text, text) for i, text in enumerate(EDGE_CASE_TEXTS, 1000)]
    examples_df = table(
        spark, rows, doc_id=pa.int64(), prompt=pa.string(), text=pa.string()
    )
    tokenizer = Tokenizer(spark, PACKING_VOCABULARY)
    reference = load_reference_tokenizer(PACKING_VOCABULARY)
    chunked_df = chunk_examples(examples_df, tokenizer, 2, limits, prompt_col="prompt")
    packed_df = pack_pieces(chunked_df, limits, pool_pieces=200)

    sequences = group_by_sequence(packed_df.collect())
    tokens_by_doc = defaultdict(dict)
    for row in assemble_sequences(packed_df, limits, pad_id=7).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        pieces = sequences[row.sequence_id]
        assert len(ids) == 128 and set(
            ids[pieces[-1].offset + pieces[-1].length :]
        ) <= {7}
        for piece, (offset, length, loss_tokens) in zip(
            pieces, row.segments, strict=True
        ):
            for i in range(length):
                is_loss_token = i >= length - loss_tokens
                tokens_by_doc[piece.doc_id][piece.start + i] = (
                    ids[offset + i],
                    is_loss_token,
                )
    for doc_id, prompt, text in rows:
        expected = [(token, False) for token in reference.encode(prompt or "").ids]
        expected += [(token, True) for token in [*reference.encode(text or "").ids, 2]]
        assert tokens_by_doc[doc_id] == dict(enumerate(expected))
    usage = [
        np.sum([(p.length, 1, p.loss_tokens) for p in seq], 0)
        for seq in sequences.values()
    ]
    assert np.max(usage, axis=0).tolist() == [128, 5, 64]


def test_sample_conversations_sequence_count_is_near_lower_bound(spark, sample_data):
    sequences = packed_instructions(spark, sample_data).collect()
    usage = np.array(
        [np.sum([(s[1], 1, s[2]) for s in row.segments], 0) for row in sequences]
    )
    responses = (
        read_table(spark, sample_data, "conversations")
        .filter("role = 'assistant'")
        .collect()
    )
    reference = load_reference_tokenizer(BYTE_VOCABULARY)
    assert usage[:, 2].sum() == sum(
        len(reference.encode(row.text)) + 1 for row in responses
    )
    assert (usage <= astuple(INSTRUCTION_LIMITS)).all()
    assert (
        len(sequences) <= 1.15 * (usage.sum(axis=0) / astuple(INSTRUCTION_LIMITS)).max()
    )


def test_dot_product_heuristic_pairs_complementary_demands():
    demands = np.array(
        [(70, 1, 10), (70, 1, 10), (30, 1, 30), (30, 1, 30), (30, 1, 0)]
    ).T
    bins, offsets = place(demands, np.array([100, 8, 40]))
    assert bins.tolist() == [0, 1, 0, 1, 2] and offsets.tolist() == [30, 30, 0, 0, 0]
    with pytest.raises(ValueError, match="exceeds"):
        place(demands, np.array([50, 8, 40]))


def test_duplicate_rows_and_null_ids_are_packed_across_all_pools(spark):
    docs_df = documents(spark, [(1, "again")] * 300 + [(None, None)] * 300)
    chunked_df = chunk_examples(docs_df, Tokenizer(spark, PACKING_VOCABULARY), 2)
    pieces = pack_pieces(chunked_df, pool_pieces=100).collect()
    assert (
        to_sorted_tuples((p.doc_id, p.length) for p in pieces)
        == [(1, 2)] * 300 + [(None, 1)] * 300
    )
    assert {sequence_id % 6 for sequence_id in group_by_sequence(pieces)} == set(
        range(6)
    )


def test_handles_empty_input(spark):
    assert pack_documents(documents(spark, [])).collect() == []
