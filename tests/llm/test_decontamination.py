"""Tests for fingerprints, the Hamming index and leak detection against brute-force results."""

from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest

from firegrid.llm import decontamination
from firegrid.llm.decontamination import (
    LeakSettings,
    drop_leaks,
    fingerprint_windows,
    flag_leaks,
    hamming_join,
)
from firegrid.llm.queries import benchmark_leaks
from firegrid.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    table,
    to_sorted_tuples,
    words,
)


def benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def test_fingerprint_is_bitwise_majority_of_feature_hashes(spark):
    words_df = spark.createDataFrame(
        pa.table({"words": [words(random.Random(0), 140)]})
    )
    hashes = words_df.selectExpr(
        "transform(words, (w, i) -> xxhash64(w, get(words, i + 1)))"
    ).first()[0]
    windows = fingerprint_windows(words_df, [8, 20, 128], 4, 2).drop("words").collect()
    assert len(windows) == 3 * 35
    for row in windows:
        window_hashes = hashes[row.start : row.start + row.size - 1]
        votes = [
            2 * sum(h >> bit & 1 for h in window_hashes) > row.size - 1
            for bit in range(64)
        ]
        assert row.fingerprint == signed(
            sum(vote << bit for bit, vote in enumerate(votes))
        )


@pytest.mark.parametrize(("radius", "blocks"), [(9, 5), (3, 4), (8, 4), (2, 2)])
def test_hamming_join_returns_exactly_the_pairs_within_radius(spark, radius, blocks):
    rng = random.Random(1)
    indexed_fingerprints = [rng.getrandbits(64) for _ in range(30)]
    probe_fingerprints = [
        bits ^ sum(1 << bit for bit in rng.sample(range(64), max(0, radius + delta)))
        for bits in indexed_fingerprints * 10
        for delta in (-2, 0, 1)
    ]
    probes_df, indexed_df = (
        spark.createDataFrame(
            pa.table(
                {name: range(len(values)), "fingerprint": list(map(signed, values))}
            )
        ).selectExpr("*", "8 AS size")
        for name, values in (
            ("probe", probe_fingerprints),
            ("item", indexed_fingerprints),
        )
    )
    joined_df = hamming_join(
        probes_df, indexed_df, LeakSettings(radius=radius, blocks=blocks)
    )
    assert to_sorted_tuples(
        joined_df.select("probe", "item").distinct()
    ) == to_sorted_tuples(
        (probe, item)
        for probe, a in enumerate(probe_fingerprints)
        for item, b in enumerate(indexed_fingerprints)
        if (a ^ b).bit_count() <= radius
    )


def test_flags_sample_documents_containing_benchmark_items(spark, sample_data):
    def read_normalized_texts(table_name: str) -> list[tuple[int, str]]:
        rows = read_table(spark, sample_data, table_name).collect()
        return [
            (row[0], f" {' '.join(re.findall(r'[^\W_]+', row.text.lower()))} ")
            for row in rows
        ]

    items = read_normalized_texts("benchmark")
    expected = [
        (doc_id, sum(item in text for _, item in items))
        for doc_id, text in read_normalized_texts("documents")
    ]
    assert to_sorted_tuples(
        benchmark_leaks(spark, sample_data), "doc_id", "n_items"
    ) == to_sorted_tuples(expected)
    assert any(count for _, count in expected)


def test_partitioned_index_finds_items_of_any_length_at_any_offset(spark):
    rng, rows, expected = random.Random(2), [], []
    items = [
        [f"{word}{size}" for word in words(rng, size)]
        for size in (1, 3, 10, 11, 14, 38, 300)
    ]
    for item_id, item in enumerate(items):
        for prefix_len, suffix_len in ((0, 0), (1, 9), (2, 0), (3, 1), (40, 30)):
            text = " ".join([*words(rng, prefix_len), *item, *words(rng, suffix_len)])
            expected.append((len(rows), True, 1, item_id, prefix_len, 1.0))
            rows.append((len(rows), text.upper().replace(" ", ",\n", 5)))
    flagged_df = flag_leaks(
        documents(spark, rows),
        benchmark(spark, enumerate(map(" ".join, items))),
        LeakSettings(index_rows=10_000),
    )
    assert to_sorted_tuples(flagged_df) == to_sorted_tuples(expected)


def test_scores_near_duplicates_by_weighted_shingles_and_handles_edge_cases(spark):
    rng = random.Random(3)
    item, instruction = words(rng, 64), words(rng, 60)
    suffixes = [words(rng, 4) for _ in range(10)]
    items = [
        (1, item),
        (0, item),
        *((10 + i, instruction + suffix) for i, suffix in enumerate(suffixes)),
    ]
    items = benchmark(
        spark, [*((i, " ".join(tokens)) for i, tokens in items), (7, None), (8, "?")]
    )
    texts = {
        20: [*item[:30], "changed", *item[31:]],
        21: item[:40],
        22: instruction + words(rng, 4),
        23: words(rng, 200_000) + item,
        None: item + item,
    }
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((doc_id, " ".join(tokens)) for doc_id, tokens in texts.items()),
    ]
    docs_df = documents(spark, [*rows, rows[10], rows[11]])
    clean_rows = [
        (doc_id, False, 0, None, None, None) for doc_id in [*range(10), 21, 21, 22]
    ]
    leaked_rows = [(20, True, 1, 0, 0, 55 / 65)] * 2
    leaked_rows += [(23, True, 1, 0, 200_000, 1.0), (None, True, 1, 0, 0, 1.0)]
    assert to_sorted_tuples(flag_leaks(docs_df, items)) == to_sorted_tuples(
        clean_rows + leaked_rows
    )
    clean_df = drop_leaks(docs_df, items)
    assert clean_df.columns == docs_df.columns
    assert to_sorted_tuples(clean_df, "doc_id") == to_sorted_tuples(
        row[:1] for row in clean_rows
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        flag_leaks(documents(spark, []), benchmark(spark, [(1, "a b")])).collect() == []
    )
    flagged_df = flag_leaks(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert to_sorted_tuples(flagged_df, "doc_id", "contaminated") == [(1, False)]


def find_best_matching_span(item: list[str], text: list[str]) -> tuple[int, float]:
    """Return the best span's start and Jaccard similarity, assuming items share no shingles."""
    item_shingles = set(zip(*(item[i:] for i in range(5))))
    text_shingles = list(zip(*(text[i:] for i in range(5))))
    best = (0, 0.0)
    for start in range(len(text_shingles)):
        seen = set()
        for shingle in text_shingles[start:]:
            seen.add(shingle)
            overlap = len(seen & item_shingles)
            if (
                similarity := overlap / (len(seen) + len(item_shingles) - overlap)
            ) > best[1]:
                best = start, similarity
    return best


def get_actual_and_expected_leaks(spark, items, variants, settings=LeakSettings()):
    """Embed item variants in random text and return the detected and brute-force leaks."""
    rng, rows, expected = random.Random(4), [], []
    for doc_id, (item_id, variant) in enumerate(variants):
        text = words(rng, rng.randrange(12)) + variant + words(rng, rng.randrange(12))
        rows.append((doc_id, " ".join(text)))
        if (best := find_best_matching_span(items[item_id], text))[
            1
        ] >= settings.threshold:
            expected.append((doc_id, item_id, *best))
    items = benchmark(spark, enumerate(map(" ".join, items)))
    leaks_df = flag_leaks(documents(spark, rows), items, settings).filter(
        "contaminated"
    )
    return to_sorted_tuples(
        leaks_df, "doc_id", "item_id", "first_word", "similarity"
    ), to_sorted_tuples(expected)


def test_detects_all_variants_with_word_substitutions(spark):
    rng, items, variants = random.Random(5), [], []
    for size, num_edits in [(51, 1), (59, 2), (67, 3), (99, 6)] * 50:
        item = words(rng, size)
        start = size // 2
        end = size // 2 + num_edits
        replacement = replace_random_words(rng, item[start:end], num_edits)
        variants.append((len(items), item[:start] + replacement + item[end:]))
        items.append(item)
    actual, expected = get_actual_and_expected_leaks(spark, items, variants)
    assert len(expected) == len(variants)
    assert actual == expected


def test_detects_item_whose_shingles_span_index_partitions(spark):
    item = words(random.Random(6), 60)
    actual, expected = get_actual_and_expected_leaks(
        spark, [item], [(0, item)], LeakSettings(index_rows=20)
    )
    assert len(expected) == 1 and actual == expected


def test_similarity_accounts_for_insertions_and_deletions(spark):
    rng = random.Random(7)
    short, medium, long = items = [words(rng, size) for size in (40, 45, 100)]
    variants = [
        short[:35],
        [*medium[:22], "added", *medium[22:]],
        medium[:22] + medium[23:],
        long[:50] + ["again"] * 1000 + long[50:],
        short * 200,
    ]
    texts = [" ".join(words(rng, 7) + variant + words(rng, 20)) for variant in variants]
    flagged_df = flag_leaks(
        documents(spark, enumerate(texts)),
        benchmark(spark, enumerate(map(" ".join, items))),
    )
    assert to_sorted_tuples(flagged_df, "doc_id", "first_word", "similarity") == [
        (doc_id, 7, similarity)
        for doc_id, similarity in enumerate([31 / 36, 37 / 46, 36 / 45, 92 / 105, 1.0])
    ]


def test_finds_best_span_for_randomly_edited_items(spark):
    rng, variants = random.Random(8), []
    items = [words(rng, rng.randrange(5, 130)) for _ in range(40)]
    for item_id in list(range(40)) * 10:
        variant = list(items[item_id])
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(variant) + 1)
            replacement = rng.choice(
                [words(rng, rng.randrange(4)), variant[pos - 6 : pos]]
            )
            variant[pos : pos + rng.randrange(4)] = replacement
        variants.append((item_id, variant))
    actual, expected = get_actual_and_expected_leaks(spark, items, variants)
    assert 50 < len(expected) < 350
    assert actual == expected


@pytest.mark.parametrize(("found", "kept"), [("true", [2]), ("false", [0, 1, 2])])
def test_drops_only_documents_matched_by_hamming_join(spark, monkeypatch, found, kept):
    monkeypatch.setattr(
        decontamination, "hamming_join", lambda *args: hamming_join(*args).filter(found)
    )
    rng = random.Random(9)
    texts = list(enumerate(" ".join(words(rng, size)) for size in (3, 60, 60)))
    clean_df = drop_leaks(documents(spark, texts), benchmark(spark, texts[:2]))
    assert to_sorted_tuples(clean_df, "doc_id") == [(doc_id,) for doc_id in kept]


def test_shared_instruction_adds_no_extra_candidate_pairs(spark, monkeypatch):
    candidate_pairs = []

    def hamming_join_spy(*args):
        joined_df = hamming_join(*args)
        candidate_pairs.extend(
            joined_df.select("row_key", "item_no").distinct().collect()
        )
        return joined_df

    monkeypatch.setattr(decontamination, "hamming_join", hamming_join_spy)
    rng = random.Random(10)
    instruction = words(rng, 30)
    texts = list(enumerate(" ".join(instruction + words(rng, 40)) for _ in range(60)))
    clean_df = drop_leaks(documents(spark, texts[39:]), benchmark(spark, texts[:40]))
    assert clean_df.count() == 20 and len(candidate_pairs) == 1


def brute_force_leaks(items, texts, settings) -> list[tuple]:
    """Return ``(doc_id, n_items, item_id, start, similarity)`` for each contaminated text.

    The last three fields describe the best match.
    """

    def make_shingles(tokens: list[str]) -> list[tuple]:
        return list(zip(*(tokens[i:] for i in range(settings.shingle_words))))

    def find_spans(weights: dict, text_shingles: list[tuple]):
        total_weight = sum(weights.values())
        for start in (
            i for i, shingle in enumerate(text_shingles) if shingle in weights
        ):
            overlap, union = 0, total_weight
            for shingle in dict.fromkeys(text_shingles[start:]):
                overlap = overlap + weights.get(shingle, 0)
                union = union + (shingle not in weights)
                if (similarity := float(overlap / union)) >= settings.threshold:
                    yield -similarity, start

    shingle_counts = Counter(
        shingle for item in items for shingle in set(make_shingles(item))
    )
    item_weights = [
        {s: Fraction(1, shingle_counts[s]) for s in make_shingles(item)}
        for item in items
    ]
    leaks = []
    for doc_id, text_shingles in enumerate(map(make_shingles, texts)):
        matches = [
            (*span, i)
            for i, weights in enumerate(item_weights)
            for span in find_spans(weights, text_shingles)
        ]
        if matches:
            neg_similarity, start, item_id = min(matches)
            leaks.append(
                (doc_id, len({i for *_, i in matches}), item_id, start, -neg_similarity)
            )
    return leaks


@pytest.mark.parametrize(
    ("threshold", "width"), [(0.8, 5), (0.5, 5), (0.9, 3), (0.7, 12)]
)
def test_detects_repetitive_and_overlapping_items_with_evenly_spaced_edits(
    spark, threshold, width
):
    rng, texts = random.Random(11), []
    shared_passage = words(rng, 14)
    items = [words(rng, size) for size in (12, 16, 20, 28, 36, 52, 68)]
    items += [rng.choices(words(rng, vocab_size), k=40) for vocab_size in (2, 5, 12)]
    items += [
        words(rng, size) + shared_passage + words(rng, size) for size in (2, 9, 25)
    ]
    for item in items:
        for num_segments in range(1, 6):
            edit_positions = [
                len(item) * i // num_segments for i in range(num_segments - 1, 0, -1)
            ]
            for num_deleted, num_repeated in ((1, 0), (0, 1), (0, width - 1)):
                variant = list(item)
                for pos in edit_positions:
                    variant[pos : pos + num_deleted] = variant[
                        max(pos - num_repeated, 0) : pos
                    ]
                texts.append(words(rng, len(texts) % 4) + variant + words(rng, 2))
    settings = LeakSettings(threshold=threshold, shingle_words=width)
    expected = brute_force_leaks(items, texts, settings)
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    flagged_df = flag_leaks(
        docs_df, benchmark(spark, enumerate(map(" ".join, items))), settings
    )
    assert 3 * len(items) < len(expected) < len(texts)
    assert to_sorted_tuples(
        flagged_df.filter("contaminated").drop("contaminated")
    ) == to_sorted_tuples(expected)
