"""Tests for random-hyperplane LSH against brute-force pairwise cosine similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from firegrid.llm.embedding_dedup import (
    CosineSettings,
    cosine_components,
    choose_lsh_params,
)
from tests.llm.corpus import components, table, to_sorted_tuples


def make_embeddings_df(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= 0.9
    adjacency = [
        set(np.flatnonzero(row).tolist()) - {i} for i, row in enumerate(is_similar)
    ]
    labels = components(adjacency)
    return to_sorted_tuples(
        (i, len(adjacency[i]), label, i == label) for i, label in enumerate(labels)
    )


@pytest.mark.parametrize("limits", [{}, {"bucket_rows": 12, "pack_rows": 16}])
def test_links_and_components_match_brute_force(spark, limits):
    rng = np.random.default_rng(0)
    tight_center, loose_center, diffuse_center, arc_x, arc_y = rng.standard_normal(
        (5, 48)
    )
    angles = np.linspace(0, 3, 12)[:, None]
    vectors = np.concatenate(
        [
            tight_center + 0.05 * rng.standard_normal((80, 48)),
            loose_center + 0.33 * rng.standard_normal((40, 48)),
            diffuse_center + 0.9 * rng.standard_normal((150, 48)),
            np.cos(angles) * arc_x + np.sin(angles) * arc_y,
            np.tile(loose_center, (20, 1)),
            rng.standard_normal((100, 48)),
        ]
    )
    rng.shuffle(vectors)
    result_df = cosine_components(
        make_embeddings_df(spark, enumerate(vectors.tolist())), CosineSettings(**limits)
    )
    assert to_sorted_tuples(result_df) == brute_force_dedup(vectors)


def test_meets_recall_near_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    base, orthogonal = np.linalg.qr(rng.standard_normal((3000, 64, 2)))[0].transpose(
        2, 0, 1
    )
    cosine = np.where(np.arange(3000) < 2000, 0.9 + 1e-9, 0.9 - 1e-9)[:, None]
    vectors = np.concatenate(
        [base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal]
    )
    result_df = cosine_components(
        make_embeddings_df(spark, enumerate(vectors.tolist()))
    )
    linked_ids = [
        row.vec_id
        for row in result_df.filter("n_links > 0 AND vec_id < 3000").collect()
    ]
    assert max(linked_ids) < 2000 and len(linked_ids) >= 0.995 * 2000


def test_counts_dense_cluster_links_without_comparing_packs(spark, tile_counts):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal(64) + 0.1 * rng.standard_normal((3000, 64))
    settings = CosineSettings(bucket_rows=100, pack_rows=50)
    result_df = cosine_components(
        make_embeddings_df(spark, enumerate(vectors.tolist())), settings
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (i, 2999, 0, i == 0) for i in range(3000)
    )
    assert tile_counts == [0]


def test_handles_edge_case_rows(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = list(enumerate(invalid * 2))
    rows += [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e200, 1.1e200]),
        (None, [1e-200, 1e-200]),
    ]
    rows += [(22, [1.0, 1.0, 0.0]), (23, [-1.0, -1.0])]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 22, 23]]
    linked = [
        (20, 3, 20, True),
        (20, 3, 20, False),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    assert to_sorted_tuples(
        cosine_components(make_embeddings_df(spark, rows))
    ) == to_sorted_tuples(singletons + linked)


def test_handles_empty_input(spark):
    assert cosine_components(make_embeddings_df(spark, [])).collect() == []


@pytest.mark.parametrize("rows", [0, 10**4, 10**7, 10**10])
def test_lsh_params_meet_target_recall_across_row_counts(rows):
    settings = CosineSettings()
    num_bits, num_tables = choose_lsh_params(rows, settings)
    assert (
        1 - (1 - (1 - settings.flip_chance) ** num_bits) ** num_tables
        >= settings.recall
    )
    assert rows / 2**num_bits <= 128
