"""Tests for the steps shared by the similarity joins, against reference implementations."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from firegrid.llm import buckets, texts
from firegrid.llm.jaccard_join import jaccard_clusters
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    components,
    documents,
    replace_random_words,
    to_sorted_tuples,
    words,
)
from tests.support.executed import measured_work


def test_word_hash_is_sum_of_chunk_hashes_at_any_offset():
    def reference_hash(word: bytes) -> int:
        offsets = range(0, len(word), 8)
        chunks = np.array(
            [int.from_bytes(word[i : i + 8], "little") for i in offsets], np.uint64
        )
        return int(
            texts.splitmix64(
                chunks ^ texts.splitmix64(len(word) - np.array(offsets))
            ).sum()
        )

    prefixes = ["0123456789abcdefghijklmnopq"[:size] for size in range(27)]
    for values in ([""], ["?"], [text or "" for text in EDGE_CASE_TEXTS] + prefixes):
        actual = texts.hash_words(*texts.flatten_bytes(pa.array(values)))
        expected = [
            re.findall(rb"[0-9A-Za-z\x80-\xff]+", text.encode()) for text in values
        ]
        assert actual.hashes.tolist() == [
            reference_hash(word) for tokens in expected for word in tokens
        ]
        assert np.diff(actual.bounds).tolist() == [len(tokens) for tokens in expected]


def test_only_unresolved_buckets_are_compared_pairwise(monkeypatch):
    # Each sketch has its first n bits set, so the Hamming distance is the difference in bit counts.
    bit_counts = [
        [5],
        [0, 10],
        [0, 11],
        [20, 10, 30],
        [0, 20, 10],
        [0, 100, 50, 110, 256, 120],
    ]
    sketches = buckets.pack_bits(
        np.arange(buckets.SKETCH_BITS) < np.concatenate(bit_counts)[:, None]
    )
    rows = [
        (bucket, bits) for bucket, counts in enumerate(bit_counts) for bits in counts
    ]
    adjacency = [
        {
            i
            for i, other in enumerate(rows)
            if other[0] == bucket and abs(other[1] - bits) <= 10
        }
        for bucket, bits in rows
    ]
    original_fn = buckets.first_connected_rows
    compared_sizes = []

    def first_connected_rows_spy(linked):
        compared_sizes.append(len(linked))
        return original_fn(linked)

    monkeypatch.setattr(buckets, "first_connected_rows", first_connected_rows_spy)
    representatives = buckets._find_representatives(
        np.array(rows)[:, 0], sketches.view(np.uint64).T, 10
    )
    assert representatives.tolist() == components(adjacency)
    assert compared_sizes == [3, 3]


def test_packs_are_batched_and_stay_intact_across_arrow_batches(spark):
    rng = random.Random(5)
    rows = [(100, None), (101, "")]
    expected = [(100, 100, 1, True), (101, 100, 1, False)]
    for first_id in range(0, 40, 2):
        base = words(rng, 200)
        a, b, c = (" ".join(replace_random_words(rng, base, 1)) for _ in range(3))
        rows += [(first_id, a), (first_id, a), (first_id + 1, b), (None, c)]
        expected += [(first_id, first_id, 3, True)]
        expected += [
            (doc_id, first_id, 3, False) for doc_id in (first_id, first_id + 1, None)
        ]
    spark.conf.set(
        batch_size_key := "spark.sql.execution.arrow.maxRecordsPerBatch", "7"
    )
    try:
        with measured_work(spark) as metrics:
            actual = to_sorted_tuples(jaccard_clusters(documents(spark, rows)))
    finally:
        spark.conf.unset(batch_size_key)
    assert actual == to_sorted_tuples(expected)
    assert not any("FlatMapGroupsInArrow" in step for step in metrics.steps)
