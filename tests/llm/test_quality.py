"""Tests for the pairwise quality ranker: held-out accuracy and threshold filtering."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, expr

from firegrid.llm.quality import pairs_from_labels, train_quality_model
from firegrid.llm.queries import train_model_from_labels, quality_scores
from firegrid.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    table,
    to_sorted_tuples,
)


def make_preferences_df(spark, pairs):
    return table(spark, pairs, better=pa.int64(), worse=pa.int64())


def generate_noisy_prose(rng: random.Random, noise_rate: float) -> str:
    """Generate synthetic prose, corrupting each word with probability ``noise_rate``."""
    words = generate_prose(rng, 200).split()
    return " ".join(word + "$$$" * (rng.random() < noise_rate) for word in words)


def test_predicts_held_out_labels_without_leakage(spark, sample_data):
    scores_df = quality_scores(spark, sample_data)
    labels_df = read_table(spark, sample_data, "labels")
    for row in scores_df.collect():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    held_out_by_label = (
        scores_df.filter("held_out").join(labels_df, "doc_id").groupBy("quality")
    )
    recalls = dict(
        held_out_by_label.agg(avg(expr("int(predicted = quality)"))).collect()
    )
    assert recalls[1] >= 0.98 and recalls[0] >= 0.9

    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    docs_df = read_table(spark, sample_data, "documents").repartition(3)
    rescored_df = train_model_from_labels(
        docs_df, labels_df.withColumn("quality", flipped_label)
    ).scores(0.3)
    assert to_sorted_tuples(rescored_df, "doc_id", "score") == to_sorted_tuples(
        scores_df, "doc_id", "score"
    )


def test_ranks_unseen_documents_from_preferences_and_filters_by_quantile(spark):
    rng = random.Random(0)
    noise_rates = [rng.random() for _ in range(400)]
    docs_df = documents(
        spark, enumerate(generate_noisy_prose(rng, rate) for rate in noise_rates)
    )
    pairs = [
        sorted(rng.sample(range(200), 2), key=noise_rates.__getitem__)
        for _ in range(2000)
    ]
    model = train_quality_model(
        docs_df, make_preferences_df(spark, pairs), reject_share=0.25, max_pairs=1500
    )
    scores = sorted(model.scores().collect())
    assert (
        np.corrcoef([row.strength for row in scores[200:]], noise_rates[200:])[0, 1]
        < -0.95
    )
    threshold = sorted(row.strength for row in scores)[100]
    assert all(
        row.kept == (row.strength >= threshold) == (row.score >= 0.5) for row in scores
    )
    assert to_sorted_tuples(model.keep(docs_df), "doc_id") == to_sorted_tuples(
        (r.doc_id,) for r in scores if r.kept
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    rows = [(i, generate_noisy_prose(rng, i % 2)) for i in range(60)]
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        rows[0],
        (None, rows[0][1]),
        (200, generate_noisy_prose(rng, 1) * 3000),
    ]
    labels = [(i, 1 - i % 2) for i in range(60)] * 2
    labels += [(0, None), (None, 1), (2, 0), (100, 1), (999, 0)]
    pairs_df = pairs_from_labels(
        table(spark, labels, doc_id=pa.int64(), quality=pa.int32())
    )
    assert 2 not in {doc_id for pair in pairs_df.collect() for doc_id in pair}
    docs_df = documents(spark, rows + edge_cases)
    model = train_quality_model(docs_df, pairs_df)
    scores = model.scores().collect()
    kept_by_id = {row.doc_id: row.kept for row in scores}
    assert len(scores) == len(rows + edge_cases) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert all(kept_by_id[i] == (i % 2 == 0) for i in range(60)) and kept_by_id[None]
    assert not any(kept_by_id[i] for i in (100, 101, 102, 103, 200))
    assert model.keep(docs_df).columns == docs_df.columns


def test_keeps_all_documents_with_words_when_no_training_pairs(spark):
    docs_df = documents(spark, [(1, "some words"), (2, "other $$$ words"), (3, None)])
    scores_df = train_quality_model(docs_df, make_preferences_df(spark, [])).scores()
    assert to_sorted_tuples(scores_df, "doc_id", "kept") == [
        (1, True),
        (2, True),
        (3, False),
    ]


def test_handles_empty_input_and_validates_reject_share(spark):
    pairs_df = pairs_from_labels(
        table(spark, [], doc_id=pa.int64(), quality=pa.int32())
    )
    assert train_quality_model(documents(spark, []), pairs_df).scores().collect() == []
    with pytest.raises(ValueError, match="share"):
        train_quality_model(documents(spark, []), pairs_df, reject_share=2)
