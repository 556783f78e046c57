"""Tests for training shards: token round trips, keyed shuffling and resumable reads."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firegrid.llm.queries import BYTE_VOCABULARY, training_shards
from firegrid.llm.tokenizer import Tokenizer
from firegrid.llm.training_order import (
    DOCUMENT_INDEX,
    Permutation,
    file_order,
    read_shards,
    shard_name,
    stream_sequences,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_tokenizer,
    generate_prose,
    to_sorted_tuples,
)

END = 50256


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = Permutation("key", size)
    indices = np.arange(size)
    assert sorted(permutation.forward(indices)) == list(indices)
    assert (permutation.backward(permutation.forward(indices)) == indices).all()


def test_permutations_are_uncorrelated_across_keys_and_support_large_sizes():
    indices = np.arange(5000)
    order_a, order_b = (Permutation(key, 5000).forward(indices) for key in "ab")
    assert np.abs(np.corrcoef([indices, order_a, order_b]) - np.eye(3)).max() < 0.05
    large_permutation = Permutation("a", 3 * 10**12)
    assert (
        large_permutation.backward(large_permutation.forward(indices)) == indices
    ).all()
    with pytest.raises(ValueError):
        Permutation("a", 10).forward(indices)


def test_edge_case_rows_round_trip_and_reads_are_resumable(spark, tmp_path):
    rng = random.Random(0)
    output_dir = tmp_path / "with blank"
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *(generate_prose(rng, 80) for _ in range(30))])
    )
    rows += [rows[-1], (None, "no id"), (99, generate_prose(rng, 30_000))]
    docs_df = documents(spark, rows)
    tokenizer = Tokenizer(spark, BYTE_VOCABULARY)
    manifest = write_shards(docs_df, str(output_dir), tokenizer, END, "key", 64, 400)

    sequences = list(stream_sequences(output_dir.as_uri()))
    assert [slot for slot, _ in sequences] == list(range(manifest.sequences))
    assert (
        manifest.shards > 3
        and (output_dir / shard_name(0)).stat().st_size == 400 * 64 * 2
    )
    slots = manifest.order.forward(np.arange(manifest.sequences))
    stream = np.concatenate([sequences[slot][1] for slot in slots]).tolist()
    assert set(stream[manifest.tokens :]) <= {END}
    index_df = spark.read.parquet(str(output_dir / DOCUMENT_INDEX))
    reference = load_reference_tokenizer(BYTE_VOCABULARY)
    actual = [
        (doc_id, stream[start : start + count])
        for doc_id, start, count in index_df.collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, [*reference.encode(text or "").ids, END]) for doc_id, text in rows
    )
    assert sum(len(ids) for _, ids in actual) == manifest.tokens

    remaining = to_sorted_tuples((slot, ids.tobytes()) for slot, ids in sequences[777:])
    assert (
        to_sorted_tuples(
            (s, ids.tobytes()) for s, ids in stream_sequences(output_dir.as_uri(), 777)
        )
        == remaining
    )
    assert (
        to_sorted_tuples(read_shards(spark, str(output_dir), 777), "slot", "ids")
        == remaining
    )

    with pytest.raises(FileExistsError):
        write_shards(docs_df, str(output_dir), tokenizer, END, "key")
    (output_dir / shard_name(0)).write_bytes(b"cut off for the test")
    with pytest.raises(OSError, match="size"):
        next(stream_sequences(output_dir.as_uri()))


def test_shards_are_independent_of_input_split_size(spark, tmp_path):
    rng = random.Random(1)
    tokenizer = Tokenizer(spark, BYTE_VOCABULARY)
    shard_contents = []
    (tmp_path / "docs").mkdir()
    for part in range(3):
        texts = [generate_prose(rng, 100) for _ in range(20 + 30 * part)]
        docs_table = pa.table(
            {"doc_id": range(len(texts)), "text": texts, "_metadata": texts}
        )
        pq.write_table(
            docs_table, tmp_path / "docs" / f"{part}.parquet", row_group_size=10
        )
    for split_bytes in ("8k", "128m"):
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        docs_df = session.read.parquet(str(tmp_path / "docs"))
        output_dir = tmp_path / split_bytes
        write_shards(
            docs_df,
            str(output_dir),
            tokenizer,
            END,
            "key",
            128,
            part=file_order(docs_df),
        )
        shard_contents.append((output_dir / shard_name(0)).read_bytes())
    assert shard_contents[0] == shard_contents[1]


def test_writes_sample_corpus_losslessly(spark, small_data):
    reference = load_reference_tokenizer(BYTE_VOCABULARY)
    docs_table = pq.read_table(f"{small_data}/documents.parquet")
    stream = [
        token
        for text in docs_table["text"].to_pylist()
        for token in [*reference.encode(text).ids, END]
    ]
    sequences = np.array(stream + [END] * (-len(stream) % 2048), "<u2").reshape(
        -1, 2048
    )
    actual_df = training_shards(spark, small_data)
    assert to_sorted_tuples(actual_df, "sequence_no", "ids_crc32") == to_sorted_tuples(
        enumerate(map(zlib.crc32, sequences))
    )


def test_handles_empty_input(spark, tmp_path):
    tokenizer = Tokenizer(spark, BYTE_VOCABULARY)
    assert (
        write_shards(documents(spark, []), str(tmp_path), tokenizer, END, "key").shards
        == 0
    )
    assert read_shards(spark, str(tmp_path)).collect() == []
