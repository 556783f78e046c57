"""Allow or block URLs by pattern rules, without evaluating every rule against every URL.

Each rule is indexed by its most selective literal token, the one found in the fewest URLs. URLs are
joined to this index on their tokens, and only the resulting candidate rules have their regex
evaluated. Uses only built-in Spark functions.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    translate,
    when,
)

from firegrid.llm.rows import create_literal_df, row_number
from firegrid.operators.hot_keys import BROADCAST_BYTES, lookup_join
from firegrid.sources.storage import materialize

# Capture groups: host, path, and query plus fragment.
_URL = r"(?s)://([^/?#]*)([^?#]*)(.*)"
_TOKEN_CHARACTERS = "A-Za-z0-9"
# Sentinel token added to every URL. It is the index key for rules with no literal token.
_ANY_URL = ""


class Rule(NamedTuple):
    """A pattern for the text after ``://`` and the verdict (``allow`` or ``block``) on a match.

    ``*`` matches any text. ``^`` matches the end of the URL or one character other than an ASCII
    letter or digit. A leading ``||`` anchors the pattern to the start of the host or of one of its
    domain labels. Hosts are lowercased before matching; the rest of the URL is case-sensitive.
    """

    pattern: str
    verdict: str
    priority: int = 0


def create_rules_df(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Create a DataFrame from a small set of rules. Read large rule lists from files instead."""
    return create_literal_df(
        spark, rules, "pattern: string, verdict: string, priority: int"
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_col: str = "page_id",
    url_col: str = "url",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, ``pattern``, ``priority`` and ``verdict``.

    The matching rule with the highest priority applies. Ties go to the longest pattern, then to
    ``block``, then to the lexicographically last pattern. If no rule matches, the pattern is null
    and the verdict is ``default``. ``n_tried`` is the number of regexes evaluated for the row.

    A URL that is null or has no ``://`` gets an empty host and path. Duplicate rows and null ids
    are classified like any other row, and empty input produces empty output. Rules with no pattern
    or verdict are ignored, a null priority defaults to 0, and rules are deduplicated.
    """
    url = coalesce(col(url_col).cast("string"), lit(""))
    host, path, rest = (regexp_extract(url, _URL, group) for group in (1, 2, 3))
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    urls = pages.select(
        row_number(),
        col(id_col).alias("id"),
        host.alias("host"),
        path.alias("path"),
        rest.alias("rest"),
    )
    urls = materialize(urls, "urls").withColumn(
        "target", concat("host", "path", "rest")
    )
    tokens = array_union(split("target", f"[^{_TOKEN_CHARACTERS}]+"), lit([_ANY_URL]))
    url_tokens = urls.withColumn("token", explode(tokens))

    index = materialize(
        _build_rule_index(rules, url_tokens, broadcast_bytes), "rule-index"
    )
    candidates = lookup_join(
        url_tokens, index, ["token"], "row_no", "left", broadcast_bytes
    )
    rank = struct("priority", length("pattern"), "verdict", "pattern")
    best_matches = candidates.groupBy("row_no", "id", "host", "path").agg(
        F.max(when(regexp_like("target", "regex"), rank)).alias("winner"),
        count("regex").alias("n_tried"),
    )
    return best_matches.select(
        col("id").alias(id_col),
        "host",
        "path",
        "winner.pattern",
        "winner.priority",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
        "n_tried",
    )


def _build_rule_index(
    rules: DataFrame, url_tokens: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Return each rule with its ``regex`` and its most selective ``token`` as the join key."""
    rules = rules.filter("pattern != '' AND verdict IS NOT NULL").fillna(
        0, ["priority"]
    )
    rule_tokens = rules.select(
        *Rule._fields, explode(_required_tokens()).alias("token")
    )
    distinct_tokens = materialize(rule_tokens.select("token").distinct(), "rule-tokens")
    matched_tokens = lookup_join(
        url_tokens, distinct_tokens, ["token"], "row_no", "left_semi", broadcast_bytes
    )
    return (
        rule_tokens.join(matched_tokens.groupBy("token").count(), "token", "left")
        .groupBy(*Rule._fields)
        .agg(
            expr("min_by(token, struct(nvl(count, 0), -length(token), token)) AS token")
        )
        .withColumn("regex", _pattern_to_regex())
    )


def _pattern_body() -> Column:
    """Strip the pattern's ``||`` anchor, or prepend a wildcard if it is unanchored."""
    pattern = col("pattern")
    unanchored = concat(lit("*"), pattern)
    return when(pattern.startswith("||"), substr(pattern, lit(3))).otherwise(unanchored)


def _required_tokens() -> Column:
    """Extract the tokens that every matching URL must contain.

    Tokens adjacent to a wildcard are excluded because they may be part of a longer URL token.
    """
    token_regex = (
        f"(?<![{_TOKEN_CHARACTERS}*])[{_TOKEN_CHARACTERS}]+(?![{_TOKEN_CHARACTERS}*])"
    )
    tokens = regexp_extract_all(concat(_pattern_body(), lit("*")), lit(token_regex), 0)
    return array_append(tokens, _ANY_URL)


def _pattern_to_regex() -> Column:
    """Convert a pattern to a regex, with atomic groups between wildcards to avoid backtracking."""
    body = regexp_replace(_pattern_body(), r"[\p{Punct}&&[^*^]]", r"\\$0")
    body = replace(body, lit("^"), lit(rf"(?:[^{_TOKEN_CHARACTERS}]|\z)"))
    body = replace(body, lit("*"), lit(")(?>.*?"))
    return concat(lit(r"(?s)\A(?>(?:[^/?#]*?\.)??"), body, lit(")"))
