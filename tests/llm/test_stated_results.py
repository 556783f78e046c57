"""Tests that the exact queries return the same results as their reference SQL."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firegrid.llm import queries, statements
from tests.llm.corpus import EDGE_CASE_TEXTS, run_duckdb_sql
from tests.support.compare import assert_same_table

REFERENCE_SQL = {
    queries.url_verdicts: statements.URL_VERDICTS_SQL,
    queries.embedding_components: statements.EMBEDDING_COMPONENTS_SQL,
    queries.archived_pages: statements.ARCHIVED_PAGES_SQL,
    queries.license_mentions: statements.BASE_LICENSE_MENTIONS_SQL,
}
# Synthetic URLs mapped to their expected site rule and verdict.
URL_CASES = {
    None: (None, "allow"),
    "example.com/en/": (None, "allow"),
    "http://example.com": (None, "allow"),
    "http://EXAMPLE.com/en/a?b://c": ("example.com/en/", "block"),
    "http://example.com/EN/": ("com/", "allow"),
    "http://a.www.example.com/en/#x": ("www.example.com/en/", "allow"),
    "http://awww.example.com/en/": ("example.com/en/", "block"),
    "http://myexample.com/en/": ("com/", "allow"),
    "http://example.com:80/en/": (None, "allow"),
    "http://net/fr/\nmore": ("net/fr/", "block"),
    "http://planet/es/": (None, "allow"),
    "http://a.org/b.net/es/": (None, "allow"),
    "http://a.net?/es/": (None, "allow"),
    "http://casino-win.example.com/de/": ("com/", "allow"),
    "http://casino-win.example.org/de/": (None, "block"),
}


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd-corpus")
    texts = [
        *EDGE_CASE_TEXTS,
        "MIT\nLicense mit license; GNU General-Public License, apache license",
    ]
    vectors = [
        None,
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, 0],
        [1, 0.8],
        [1, 0.4],
        [2, 0],
        [0, 1],
    ]
    bodies = [None, "", "a" * 99, "é" * 50, "b" * 500]
    tables = {
        "documents": {"doc_id": range(len(texts)), "text": texts},
        "embeddings": {
            "vec_id": range(9),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        },
        "pages": {
            "page_id": range(len(URL_CASES)),
            "url": list(URL_CASES),
            "html": bodies * 3,
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("data", ["sample_data", "odd_corpus"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(request, spark, query, data):
    data_dir = request.getfixturevalue(data)
    expected = run_duckdb_sql(REFERENCE_SQL[query], data_dir)
    assert_same_table(
        query(spark, data_dir).toArrow().select(range(expected.num_columns)), expected
    )


def test_uses_longest_site_rule_and_falls_back_to_junk_patterns(spark, odd_corpus):
    verdicts = sorted(queries.url_verdicts(spark, odd_corpus).collect())
    assert [(row.rule, row.verdict) for row in verdicts] == list(URL_CASES.values())
