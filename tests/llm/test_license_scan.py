"""Tests for license detection by diagonal voting against a full-text reference alignment."""

from __future__ import annotations

import random
import re

import pytest

from firegrid.llm.license_scan import Template, align, scan_licenses, create_template_df
from firegrid.llm.license_templates import COMMON_LICENSES, NOTICES
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, to_sorted_tuples, words
from tests.support.executed import measured_work


def min_edit_distance(template: list[str], text: list[str]) -> int:
    row = [0] * (len(text) + 1)
    for i, template_word in enumerate(template, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (word != template_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def spans(spark, rows, templates, *column_names):
    scan = scan_licenses(documents(spark, rows), create_template_df(spark, templates))
    return to_sorted_tuples(
        scan.documents.join(scan.spans, "row_key"), "doc_id", *column_names
    )


def test_align_returns_span_with_minimum_edit_distance():
    rng = random.Random(0)
    for _ in range(300):
        template, text = (
            rng.choices("abc", k=rng.randint(1, size)) for size in (8, 20)
        )
        distance, start, end = align(template, text)
        assert (
            distance
            == min_edit_distance(template, text)
            == min_edit_distance(template, text[start:end])
        )


def test_detects_edited_notices_that_meet_similarity_threshold(spark):
    rng, rows, expected = random.Random(1), [], []
    # Synthetic license notice.
    notice = [f"term{i}" for i in range(50)]
    for doc_id in range(120):
        edited = list(notice)
        for pos in sorted(rng.sample(range(2, 50, 6), rng.randrange(9)), reverse=True):
            edited[pos : pos + rng.randrange(3)] = words(rng, rng.randrange(4))
        text = words(rng, rng.randrange(20)) + edited + words(rng, rng.randrange(20))
        rows.append((doc_id, " ".join(text)))
        if (distance := min_edit_distance(notice, text)) <= 10:
            expected.append((doc_id, 1 - distance / 50))
    assert 30 < len(expected) < 110
    assert spans(
        spark, rows, [Template("own", " ".join(notice))], "similarity"
    ) == to_sorted_tuples(expected)


def test_ignores_out_of_order_matches(spark):
    notice = NOTICES[0].text.split()
    swapped = [
        word
        for i in range(0, 70, 14)
        for word in notice[i + 7 : i + 14] + notice[i : i + 7]
    ]
    rows = [
        (1, " ".join(swapped)),
        (2, f"Some code. {NOTICES[0].text.upper()} {NOTICES[0].text}"),
    ]
    actual = spans(
        spark, rows, COMMON_LICENSES, "label", "first_word", "last_word", "similarity"
    )
    size = len(re.findall(r"\w+", NOTICES[0].text))
    assert actual == [
        (2, "mit", start, start + size - 1, 1.0) for start in (2, 2 + size)
    ]


def test_handles_edge_case_rows(spark):
    templates = [Template("mit", "MIT License")] * 2 + [
        Template(None, "one"),
        Template("none", None),
    ]
    long_text = "word " * 300_000 + "mit license"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "mit-license MIT_LICENSE mit"),
        (None, long_text),
    ]
    rows += [(21, "the mit license")] * 2 + [
        (22, "mit licenses, submit license, mİt license")
    ]
    scan = scan_licenses(documents(spark, rows), create_template_df(spark, templates))
    counts = to_sorted_tuples(scan.documents, "doc_id", "n_words")
    assert len(counts) == len(rows) and {
        (0, 0),
        (1, 0),
        (3, 0),
        (4, 1),
        (20, 5),
    } <= set(counts)
    actual = to_sorted_tuples(
        scan.documents.join(scan.spans, "row_key"), "doc_id", "first_word"
    )
    assert actual == [(20, 0), (20, 2), (21, 1), (21, 1), (None, 300_000)]


@pytest.mark.parametrize(
    ("rows", "templates"), [([], COMMON_LICENSES), ([(1, "mit license")], [])]
)
def test_handles_empty_corpus_or_template_list(spark, rows, templates):
    scan = scan_licenses(documents(spark, rows), create_template_df(spark, templates))
    assert scan.documents.count() == len(rows) and scan.spans.collect() == []


def test_span_includes_words_far_from_an_exact_match(spark):
    (notice,) = (notice for notice in NOTICES if notice.label == "isc")
    edited = re.findall(r"\w+", notice.text)
    edited[3:16:4] = ["changed"] * 4
    rows = [(1, " ".join(["some", "code", *edited, "more"]))] * 2
    actual = spans(
        spark, rows, COMMON_LICENSES, "label", "first_word", "last_word", "similarity"
    )
    assert actual == [(1, "isc", 2, 35, 1 - 4 / 34)] * 2


def test_similarity_matches_edit_distance_for_random_edits(spark):
    rng, rows, expected = random.Random(2), [], []
    # Synthetic license notices.
    notices = [
        [f"term{size}x{i}" for i in range(size)] for size in (5, 10, 15, 34, 50, 70)
    ]
    for doc_id, notice in enumerate(notices * 150):
        edited, max_edits = list(notice), len(notice) // 5
        for _ in range(max_edits + rng.randint(-1, 1)):
            pos, (num_deleted, num_added) = rng.randrange(len(edited)), divmod(
                rng.randint(1, 3), 2
            )
            edited[pos : pos + num_deleted] = words(rng, num_added)
        text = words(rng, rng.randrange(9)) + edited + words(rng, rng.randrange(9))
        rows.append((doc_id, " ".join(text)))
        if (distance := min_edit_distance(notice, text)) <= max_edits:
            expected.append((doc_id, 1 - distance / len(notice)))
    actual = spans(
        spark,
        rows,
        [Template("own", " ".join(tokens)) for tokens in notices],
        "similarity",
    )
    assert 500 < len(expected) < len(rows)
    assert actual == to_sorted_tuples(expected)


def test_reports_notice_with_repeated_clause_once(spark):
    # Synthetic license notice.
    clause, rest = (
        [f"{prefix}{i}" for i in range(12)] for prefix in ("clause", "rest")
    )
    notice = " ".join(clause * 2 + rest + [f"end{i}" for i in range(14)])
    rows = [(1, f"{'word ' * 30}{notice}{' word' * 30}")]
    assert spans(spark, rows, [Template("own", notice)], "first_word") == [(1, 30)]


def test_generates_ngrams_only_at_candidate_positions(spark):
    rows = [
        (1, " ".join([*words(random.Random(3), 5000), "MIT", "License"])),
        (2, None),
    ]
    with measured_work(spark) as metrics:
        assert spans(spark, rows, COMMON_LICENSES, "label", "first_word") == [
            (1, "mit", 5000)
        ]
    assert 0 < metrics.total("Generate posexplode", "row_key") < 100


def test_word_separators_and_case_folding_are_ascii_only(spark):
    # Synthetic names and texts. U+212A is the Kelvin sign, which lowercases to "k".
    templates = [
        Template("own", "Kay Terms"),
        Template("own", "Été"),
        Template("own", "a b c d"),
    ]
    chars = [*map(chr, range(256)), "\u2003", "\u212a", "🔥"]
    rows = [(i, f"KAY{char}Terms") for i, char in enumerate(chars)]
    rows += [(300, "\u212aay terms"), (301, "été ÉTÉ ÉTé"), (302, "a b c")]
    rows += [(None, "é A B C D")] * 2
    separator_matches = [
        (i, 0) for i, char in enumerate(chars) if char.isascii() and not char.isalnum()
    ]
    expected = [*separator_matches, (301, 2), (None, 1), (None, 1)]
    assert spans(spark, rows, templates, "first_word") == to_sorted_tuples(expected)
