"""Tests that each pipeline stage feeds the next and that clean documents are retained."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="module")
def sample(sample_data) -> dict[str, pa.Table]:
    table_names = ("documents", "labels", "benchmark")
    return {
        name: pq.read_table(f"{sample_data}/{name}.parquet") for name in table_names
    }


def select_clean_documents(sample: dict[str, pa.Table]) -> list[dict]:
    """Return long, high-quality, uncontaminated documents whose sampled substrings are unique."""
    high_quality_ids = {
        row["doc_id"] for row in sample["labels"].to_pylist() if row["quality"]
    }
    items = sample["benchmark"]["text"].to_pylist()
    rows = sample["documents"].to_pylist()
    corpus = "\n".join(row["text"] for row in rows)
    return [
        row
        for row in rows
        if row["doc_id"] in high_quality_ids and len(row["text"]) > 1500
        if not any(item in row["text"] for item in items)
        if all(
            corpus.count(row["text"][i : i + 60]) == 1 for i in range(600, 1400, 200)
        )
    ]


def test_drops_injected_documents_and_packs_clean_documents(spark, sample, tmp_path):
    clean_docs = select_clean_documents(sample)
    first, second, third = (row["text"] for row in clean_docs[:3])
    # Synthetic duplicates, low-quality text and a benchmark leak.
    bad_texts = [
        first,
        f"{second} And one more.",
        " | ".join(third.split()),
        f"{first[:700]}\n{sample['benchmark']['text'][0]}\n{second[:700]}",
        None,
    ]
    injected_docs = pa.table(
        {"doc_id": range(10**6, 10**6 + len(bad_texts)), "text": bad_texts}
    )
    docs = pa.concat_tables(
        [sample["documents"], injected_docs], promote_options="permissive"
    )
    for name, table in (sample | {"documents": docs}).items():
        pq.write_table(table, tmp_path / f"{name}.parquet")
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert {row["doc_id"] for row in clean_docs} <= packed_ids and max(
        packed_ids
    ) < 10**6


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(spark, sample_data, name, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 10**6),
        (None, "no id"),
        (-1, "twice"),
        (-1, "twice"),
    ]
    docs_df = documents(spark, rows)
    result_df = stage(spark, docs_df, sample_data)
    if name == "packing":
        assert result_df.filter("start = 0").count() == len(rows)
    else:
        num_dropped = {"quality": 4, "near_duplicates": 2, "decontamination": 0}[name]
        assert (
            result_df.columns == docs_df.columns
            and result_df.count() == len(rows) - num_dropped
        )
    assert stage(spark, documents(spark, []), sample_data).count() == 0
