"""Tests token IDs and counts against the IDs and offsets from the reference tokenizer."""

from __future__ import annotations

import random
import re
from itertools import pairwise

import pyarrow as pa
import pytest
import tokenizers

from firegrid.llm import tokenizer as tokenizer_module
from firegrid.llm.queries import (
    BYTE_VOCABULARY,
    PACKING_VOCABULARY,
    paragraph_token_counts,
)
from firegrid.llm.token_counts import (
    ALLOCATION_RULES,
    count_tokens_by_field,
    count_tokens_by_section,
)
from firegrid.llm.tokenizer import Tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_tokenizer,
    generate_prose,
    table,
    to_sorted_tuples,
)


def encode_to_id_lists(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, PACKING_VOCABULARY])
@pytest.mark.parametrize("plain_specials", [True, False])
def test_cached_piecewise_encoding_matches_full_text_encoding(
    spark, monkeypatch, name, plain_specials
):
    monkeypatch.setattr(tokenizer_module, "MEMO_BYTES", 20_000)
    fragments = [
        *"aZé7.,!'<| \n\t\u00a0\u0301Σ🔥\x1c\x85",
        "  ",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    tokenizer = Tokenizer(spark, name, plain_specials)
    reference = load_reference_tokenizer(name, plain_specials)
    rng = random.Random(0)
    assert tokenizer._in_pieces
    assert encode_to_id_lists(tokenizer, []) == [] and encode_to_id_lists(
        tokenizer, [""]
    ) == [[]]
    for _ in range(4):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)
        ]
        texts += EDGE_CASE_TEXTS[1:]
        expected = reference.encode_batch(texts, add_special_tokens=False)
        assert encode_to_id_lists(tokenizer, texts) == [
            encoding.ids for encoding in expected
        ]


def test_encodes_full_text_when_vocabulary_has_cross_word_tokens(spark, tmp_path):
    # Synthetic vocabulary with a merge that crosses a word boundary.
    bpe_model = tokenizers.models.BPE({"o": 0, "f": 1, " ": 2, "f ": 3}, [("f", " ")])
    tokenizers.Tokenizer(bpe_model).save(str(tmp_path / "merging.json"))
    assert encode_to_id_lists(
        Tokenizer(spark, str(tmp_path / "merging.json")), ["of of"]
    ) == [[0, 3, 0, 1]]


def brute_force_section_tokens(
    reference, doc_id, parts: list[str], rule: str
) -> list[tuple]:
    end_offsets = [sum(map(len, parts[: i + 1])) for i in range(len(parts))]
    sections = list(pairwise([0, *end_offsets]))
    spans = reference.encode("".join(parts), add_special_tokens=False).offsets
    counts = [0] * len(parts)
    crossing_counts = [0] * len(parts)
    for start, end in spans:
        overlaps = [
            min(end, sec_end) - max(start, sec_start) for sec_start, sec_end in sections
        ]
        overlapping = [i for i, size in enumerate(overlaps) if size > 0]
        section_by_rule = {
            "start": overlapping[0],
            "end": overlapping[-1],
            "overlap": overlaps.index(max(overlaps)),
        }
        counts[section_by_rule[rule]] += 1
        for i in overlapping:
            crossing_counts[i] += len(overlapping) > 1
    return [
        (doc_id, i, *sections[i], counts[i], crossing_counts[i], len(spans))
        for i in range(len(parts))
    ]


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_section_token_counts_match_reference_offsets(spark, rule):
    rng = random.Random(1)
    reference = load_reference_tokenizer(BYTE_VOCABULARY)
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *(generate_prose(rng, 60) for _ in range(20))])
    )
    rows += [rows[-1], (None, "international waters")]
    expected = []
    for doc_id, text in rows:
        parts = re.findall(r"[^ at🔥]*[ at🔥]|[^ at🔥]+", text or "") or [""]
        expected += brute_force_section_tokens(reference, doc_id, parts, rule)
    tokenizer = Tokenizer(spark, BYTE_VOCABULARY)
    counts_df = count_tokens_by_section(
        documents(spark, rows), tokenizer, "[ at🔥]", rule
    )
    assert to_sorted_tuples(counts_df) == to_sorted_tuples(expected)
    assert any(row[5] for row in expected)


def test_counts_nullable_fields_as_sections(spark):
    rows = [
        (1, "Ques", "tion one", "done"),
        (2, "inter", None, "national"),
        (3, None, None, None),
    ]
    fields = dict.fromkeys(["title", "body", "note"], pa.string())
    examples_df = table(spark, rows, doc_id=pa.int64(), **fields)
    counts_df = count_tokens_by_field(
        examples_df, Tokenizer(spark, BYTE_VOCABULARY), list(fields), ""
    )
    reference = load_reference_tokenizer(BYTE_VOCABULARY)
    assert to_sorted_tuples(counts_df) == to_sorted_tuples(
        (*row, field)
        for doc_id, *parts in rows
        for row, field in zip(
            brute_force_section_tokens(
                reference, doc_id, [p or "" for p in parts], "overlap"
            ),
            fields,
        )
    )


def test_counts_long_text_without_truncation(spark):
    text = generate_prose(random.Random(2), 2000) * 200
    counts_df = count_tokens_by_section(
        documents(spark, [(1, text)]), Tokenizer(spark, BYTE_VOCABULARY)
    )
    n_tokens = len(
        load_reference_tokenizer(BYTE_VOCABULARY).encode(text, add_special_tokens=False)
    )
    assert counts_df.selectExpr("sum(n_tokens)", "max(end_char)").first() == (
        n_tokens,
        len(text),
    )


def test_paragraph_counts_sum_to_document_totals(spark, small_data):
    paragraphs_df = paragraph_token_counts(spark, small_data)
    totals_df = paragraphs_df.groupBy("doc_id", "doc_tokens").sum("n_tokens")
    reference = load_reference_tokenizer(BYTE_VOCABULARY)
    docs_df = spark.read.parquet(f"{small_data}/documents.parquet")
    token_counts = {
        row.doc_id: len(reference.encode(row.text)) for row in docs_df.collect()
    }
    assert to_sorted_tuples(totals_df) == to_sorted_tuples(
        (doc_id, count, count) for doc_id, count in token_counts.items()
    )


def test_handles_empty_input_and_rejects_invalid_arguments(spark):
    empty_df = documents(spark, [])
    tokenizer = Tokenizer(spark, BYTE_VOCABULARY)
    assert count_tokens_by_section(empty_df, tokenizer).collect() == []
    with pytest.raises(ValueError, match="rule"):
        count_tokens_by_section(empty_df, tokenizer, rule="middle")
    with pytest.raises(ValueError, match="every byte"):
        count_tokens_by_section(empty_df, Tokenizer(spark, PACKING_VOCABULARY))
