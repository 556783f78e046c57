"""Tests for the chosen-path similarity join against brute-force pairwise Jaccard similarity."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from firegrid.llm import jaccard_join
from firegrid.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    jaccard_clusters,
    runs_needed,
)
from firegrid.llm.queries import near_duplicate_classes
from tests.llm.corpus import (
    components,
    documents,
    replace_random_words,
    to_sorted_tuples,
    words,
)


def brute_force_dedup(
    texts: list[str], threshold: float = 0.8, shingle_size: int = 5
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        tokens = re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.lower())
        shingle_sets.append(
            {
                tuple(tokens[i : i + shingle_size])
                for i in range(max(1, len(tokens) - shingle_size + 1))
            }
        )
    adjacency = [set() for _ in shingle_sets]
    for a, b in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap / (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            >= threshold
        ):
            adjacency[a].add(b)
            adjacency[b].add(a)
    return to_sorted_tuples(
        (i, label, len(adjacency[i]), i == label)
        for i, label in enumerate(components(adjacency))
    )


def generate_near_duplicates(rng: random.Random) -> list[str]:
    """Generate near-threshold clusters, a long chain, exact duplicates and overlapping texts."""
    base = words(rng, 150)
    passage = words(rng, 60)
    chain_words = words(rng, 400)
    texts = [replace_random_words(rng, base, rng.randint(0, 3)) for _ in range(70)]
    texts += [passage + words(rng, rng.randint(10, 60)) for _ in range(60)]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 8)]
    texts += [words(rng, rng.randint(1, 40)) for _ in range(40)]
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


def test_sample_corpus_clusters_match_brute_force(spark, small_data):
    texts = (
        pq.read_table(f"{small_data}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert to_sorted_tuples(
        near_duplicate_classes(spark, small_data)
    ) == brute_force_dedup(texts)


@pytest.mark.parametrize(("threshold", "size"), [(0.8, 5), (0.6, 3)])
def test_finds_all_links_with_deep_paths_and_small_packs(spark, threshold, size):
    texts = generate_near_duplicates(random.Random(1))
    settings = JoinSettings(threshold, size, bucket_rows=16, pack_rows=8)
    clusters_df = jaccard_clusters(documents(spark, enumerate(texts)), settings)
    assert to_sorted_tuples(clusters_df) == brute_force_dedup(texts, threshold, size)


def test_adds_runs_when_paths_exceed_planned_depth(spark, monkeypatch):
    run_counts = []

    def runs_needed_spy(settings: JoinSettings, depth: int) -> int:
        run_counts.append(runs_needed(settings, depth))
        return run_counts[-1]

    monkeypatch.setattr(jaccard_join, "PLANNED_DEPTH", 1)
    monkeypatch.setattr(jaccard_join, "runs_needed", runs_needed_spy)
    texts = generate_near_duplicates(random.Random(2))
    clusters_df = jaccard_clusters(
        documents(spark, enumerate(texts)), JoinSettings(bucket_rows=40)
    )
    assert to_sorted_tuples(clusters_df) == brute_force_dedup(texts)
    assert run_counts[-1] > run_counts[0]


def test_counts_dense_cluster_links_without_comparing_packs(spark, tile_counts):
    rng = random.Random(3)
    base = words(rng, 200)
    docs_df = documents(
        spark, ((i, " ".join(replace_random_words(rng, base, 1))) for i in range(3000))
    )
    clusters_df = jaccard_clusters(docs_df, JoinSettings(bucket_rows=100, pack_rows=50))
    assert to_sorted_tuples(clusters_df) == to_sorted_tuples(
        (i, 0, 2999, i == 0) for i in range(3000)
    )
    assert tile_counts == [0]


def test_handles_edge_case_rows(spark):
    rng = random.Random(4)
    long_doc = words(rng, 300_000)
    nine_words = "a b c d e f g h i"
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Two words"),
        (5, "two, WORDS."),
        (6, nine_words),
        (6, nine_words),
        (None, nine_words[:-2]),
        (8, nine_words[:-4]),
        (9, " ".join(long_doc)),
        (10, " ".join(replace_random_words(rng, long_doc, 1000))),
        (11, " ".join(long_doc[:150_000] + words(rng, 150_000))),
    ]
    docs_df = documents(spark, rows)
    # The eight-word prefix shares four of five shingles, exactly meeting the inclusive threshold.
    assert to_sorted_tuples(jaccard_clusters(docs_df)) == to_sorted_tuples(
        [
            (1, 1, 1, True),
            (2, 1, 1, False),
            (3, 3, 0, True),
            (4, 4, 1, True),
            (5, 4, 1, False),
            (6, 6, 2, True),
            (6, 6, 2, False),
            (None, 6, 2, False),
            (8, 8, 0, True),
            (9, 9, 1, True),
            (10, 9, 1, False),
            (11, 11, 0, True),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        1,
        3,
        4,
        6,
        8,
        9,
        11,
    ]


def test_handles_empty_input(spark):
    assert jaccard_clusters(documents(spark, [])).collect() == []


def test_runs_needed_increases_with_recall_and_depth():
    assert runs_needed(JoinSettings(recall=0.9), 3) < runs_needed(JoinSettings(), 3)
    assert runs_needed(JoinSettings(), 3) < runs_needed(JoinSettings(), 9)
    assert runs_needed(JoinSettings(threshold=1.0), 9) == 1


@pytest.mark.parametrize(
    "wrong", [{"threshold": 0}, {"threshold": 0.05}, {"recall": 1}]
)
def test_rejects_infeasible_settings(wrong):
    with pytest.raises(ValueError):
        JoinSettings(**wrong)
