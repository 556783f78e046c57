"""Tests the token-indexed URL filter against brute-force rule matching. All URLs are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from firegrid.llm.url_filter import Rule, classify_urls, create_rules_df
from tests.llm.corpus import table, to_sorted_tuples


def pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string())


def matches_pattern(pattern: str, url: str) -> bool:
    host, rest = re.fullmatch(
        r"([^/?#]*)(.*)", url.partition("://")[2], re.DOTALL
    ).groups()
    wildcard_regexes = {"*": ".*", "^": r"([^A-Za-z0-9]|\Z)"}
    body = "".join(
        wildcard_regexes.get(char, re.escape(char))
        for char in pattern.removeprefix("||")
    )
    anchor = r"\A([^/?#]*\.)?" if pattern.startswith("||") else ""
    return bool(re.search(anchor + body, host.lower() + rest, re.DOTALL))


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0])
def test_verdicts_match_brute_force(spark, broadcast_bytes):
    rng = random.Random(0)
    tokens = ["ad", "ads", "Ad", "shop", "com", "x1"]

    def join_random_tokens(count: int, separators: str) -> str:
        parts = [rng.choice(tokens) + rng.choice(separators) for _ in range(count)]
        return "".join(parts)[: rng.choice([-1, None])]

    urls = [
        f"https://{join_random_tokens(3, '..-')}/{join_random_tokens(rng.randrange(4), '/?=.(+')}"
        for _ in range(400)
    ]
    rules = [
        Rule(
            rng.choice(["||", "", "^", "/"])
            + join_random_tokens(rng.randint(1, 3), "./-^*(+?"),
            rng.choice(["allow", "block"]),
            rng.randrange(2),
        )
        for _ in range(120)
    ]
    expected = []
    for page_id, url in enumerate(urls):
        matches = [
            (r.priority, len(r.pattern), r.verdict, r.pattern)
            for r in rules
            if matches_pattern(r[0], url)
        ]
        expected.append((page_id, *max(matches, default=(0, 0, "allow", None))[2:]))
    verdicts_df = classify_urls(
        pages(spark, enumerate(urls)),
        create_rules_df(spark, rules),
        broadcast_bytes=broadcast_bytes,
    )
    assert to_sorted_tuples(
        verdicts_df, "page_id", "verdict", "pattern"
    ) == to_sorted_tuples(expected)


def test_prunes_rules_by_rare_token_without_python_udfs(spark):
    rules = [Rule(f"||site{i}.example.com/", "block") for i in range(0, 1000, 2)]
    pages_df = pages(spark, ((i, f"http://site{i}.example.com/") for i in range(100)))
    verdicts_df = classify_urls(pages_df, create_rules_df(spark, rules))
    expected = [(i, 0, "allow") if i % 2 else (i, 1, "block") for i in range(100)]
    assert to_sorted_tuples(
        verdicts_df, "page_id", "n_tried", "verdict"
    ) == to_sorted_tuples(expected)
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop", verdicts_df._jdf.queryExecution().toString()
    )


def test_handles_edge_case_rows(spark):
    rules = [
        Rule("||a.org^", "allow"),
        Rule("||a.org^", "block", None),
        Rule("||a.org^", "block"),
        Rule("a*a*a*a*a*a*b", "allow", 5),
        Rule(None, "allow", 9),
        Rule("", "allow", 9),
        Rule("*", None, 9),
    ]
    long_path = "/" + "a" * 200_000
    rows = [
        (1, None),
        (2, "a.org/x"),
        (3, "x://A.Org"),
        (3, "x://A.Org"),
        (None, "x://É.a.org?q/r"),
    ]
    verdicts_df = classify_urls(
        pages(spark, [*rows, (4, f"x://h{long_path}")]),
        create_rules_df(spark, rules),
        "ask",
    )
    assert to_sorted_tuples(
        verdicts_df, "page_id", "host", "path", "verdict"
    ) == to_sorted_tuples(
        [
            (1, "", "", "ask"),
            (2, "", "", "ask"),
            (3, "a.org", "", "block"),
            (3, "a.org", "", "block"),
            (None, "É.a.org", "", "block"),
            (4, "h", long_path, "ask"),
        ]
    )


def test_handles_empty_pages_or_rules(spark):
    assert (
        classify_urls(
            pages(spark, []), create_rules_df(spark, [Rule("a", "block")])
        ).collect()
        == []
    )
    verdicts_df = classify_urls(
        pages(spark, [(1, "x://a/")]), create_rules_df(spark, [])
    )
    assert to_sorted_tuples(verdicts_df, "pattern", "verdict") == [(None, "allow")]
