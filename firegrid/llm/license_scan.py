"""Detect license text in documents using n-gram matching and diagonal voting.

Word n-grams are hashed and joined to an index of their positions in the templates. Hits from one
occurrence share a *diagonal* (document position minus template position), and inserted or deleted
words shift them to a neighbouring one. Bands of diagonals with enough votes are verified by
word-level alignment with their template. A phrase hit already includes all its words; for longer
templates, a second scan fetches the words of the candidate bands.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    lag,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    translate,
    when,
    xxhash64,
)

from firegrid.llm.rows import create_literal_df, row_key, semi_join_on_row_key
from firegrid.llm.texts import clean_text
from firegrid.operators.frames import compute_once
from firegrid.operators.hot_keys import broadcast_if_small, lookup_join
from firegrid.sources.storage import materialize

NGRAM_SIZE = 4

_SPAN_SCHEMA = (
    "row_key struct<id: bigint, value: bigint>, label string, template string, first_word bigint, "
    "last_word bigint, similarity double"
)


class Template(NamedTuple):
    """A license name, notice or full text, with the label assigned to its matches."""

    label: str
    text: str


class LicenseScan(NamedTuple):
    """Scan results as two DataFrames with ``row_key`` as the join key.

    ``documents`` has the id and ``n_words`` of every input row. ``spans`` has one row per match,
    with ``label``, ``template`` (its normalized text), ``first_word`` and ``last_word``
    (zero-based) and ``similarity``.
    """

    documents: DataFrame
    spans: DataFrame


def create_template_df(spark: SparkSession, templates: Iterable[Template]) -> DataFrame:
    """Create a DataFrame from a few templates. Read large catalogues from files instead."""
    return create_literal_df(spark, templates, "label: string, text: string")


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    min_similarity: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LicenseScan:
    """Find document spans that fuzzy-match a template (``label``, ``text``).

    Similarity is ``1 - edit distance / template length``, measured in words. A template of up to
    ``NGRAM_SIZE`` words is a phrase: it must match exactly, and every occurrence is reported. If
    spans within a band tie, the first is reported.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Null
    text is treated as empty. Duplicate rows and null ids are scanned normally, and empty input
    produces empty output. Templates are deduplicated, and those without a label or words are
    ignored.
    """
    templates = materialize(_prepare_templates(templates, min_similarity), "templates")
    sizes = [
        size for (size,) in templates.select("gram_words").distinct().collect()
    ] or [1]
    index = (
        _with_ngrams(_with_word_windows(templates, min(sizes)), sizes)
        .filter("size = gram_words AND position BETWEEN 0 AND size(words) - size")
        .withColumnRenamed("position", "template_position")
    )
    index_cols = [
        "gram",
        "template_no",
        "template_position",
        "length",
        "edits",
        "min_votes",
    ]
    index = materialize(index.select("opening", *index_cols), "template-grams")
    tokenized = docs.select(
        row_key(id_col, text_col),
        col(id_col).alias("id"),
        _split_words(text_col).alias("words"),
    )
    windows = _with_word_windows(tokenized, min(sizes)).selectExpr(
        "row_key", "id", "bigint(size(words)) AS n_words", "position", "run", "opening"
    )
    ngrams = _with_ngrams(_filter_by_prefix(windows, index), sizes).selectExpr(
        "row_key",
        "id",
        "gram",
        "position",
        "n_words",
        "position < 0 AND size_no = 0 AS is_document",
        "slice(run, 1, size) AS passage",
    )
    hits = lookup_join(ngrams, index.select(*index_cols), ["gram"], "row_key", "left")
    hits = materialize(
        hits.filter("is_document OR template_no IS NOT NULL").drop("gram"), "hits"
    )

    bands = materialize(
        _find_candidate_bands(hits.filter("template_no IS NOT NULL").distinct()),
        "bands",
    )
    raw_texts = docs.select(row_key(id_col, text_col), col(text_col).alias("text"))
    bands = _with_passages(bands, raw_texts)
    spans = lookup_join(bands, templates, ["template_no"], "row_key").mapInArrow(
        _verify_candidates, _SPAN_SCHEMA
    )
    documents = hits.filter("is_document").select(
        "row_key", col("id").alias(id_col), "n_words"
    )
    return LicenseScan(documents, spans)


def _split_words(text_col: str) -> Column:
    """Split a text column into words, lowercasing only ASCII letters.

    ``lower`` is much faster than ``translate``, but is equivalent only for ASCII text. The regex
    uses named character classes because Java resolves them with a table lookup, whereas it tests
    explicit ranges one by one.
    """
    clean = clean_text(text_col)
    lowered = when(F.length(clean) == octet_length(clean), lower(clean)).otherwise(
        translate(clean, string.ascii_uppercase, string.ascii_lowercase)
    )
    return regexp_extract_all(lowered, lit(r"[\p{Alnum}\P{ASCII}]+"), 0)


def _prepare_templates(templates: DataFrame, min_similarity: float) -> DataFrame:
    """Tokenize and deduplicate templates, adding an id, the allowed ``edits`` and ``min_votes``.

    An edit breaks at most ``gram_words`` n-grams, which gives a lower bound on the votes of a true
    match. The n-gram size is small enough that at least one stays intact after all allowed edits.
    """
    length = F.size("words")
    max_edits = when(
        length > NGRAM_SIZE, floor(F.round(length * (1 - min_similarity), 9))
    )
    intact_run_length = expr("int(greatest(length div (edits + 1), 1))")
    return (
        templates.select("label", _split_words("text").alias("words"))
        .filter("label IS NOT NULL AND size(words) > 0")
        .distinct()
        .withColumn("template_no", monotonically_increasing_id())
        .withColumns({"length": length, "edits": max_edits.otherwise(0)})
        .withColumn("gram_words", least(intact_run_length, lit(NGRAM_SIZE)))
        .withColumn("min_votes", expr("size(words) + 1 - (edits + 1) * gram_words"))
    )


def _with_word_windows(tokenized: DataFrame, prefix_length: int) -> DataFrame:
    """Explode texts into sliding windows: ``position``, words (``run``), prefix hash (``opening``).

    Every text also gets a sentinel row at position -1 with a null prefix hash.
    """
    prefix = [get("words", col("position") + offset) for offset in range(prefix_length)]
    return (
        tokenized.withColumn("position", expr("explode(sequence(-1, size(words) - 1))"))
        .withColumn(
            "run", expr(f"slice(words, greatest(position, 0) + 1, {NGRAM_SIZE})")
        )
        .withColumn("opening", when(col("position") >= 0, xxhash64(*prefix)))
    )


def _filter_by_prefix(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Keep sentinel rows and windows with an indexed prefix. One lookup covers all n-gram sizes."""
    prefixes = materialize(
        index.selectExpr("opening", "true AS is_known").distinct(), "openings"
    )
    windows = lookup_join(windows, prefixes, ["opening"], "row_key", "left")
    return windows.filter("position < 0 OR is_known").drop("opening", "is_known")


def _with_ngrams(windows: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Explode windows into one n-gram hash (``gram``) per ``size``; it is null at position -1."""
    words = [get("run", offset) for offset in range(NGRAM_SIZE)]
    hashes = [xxhash64(lit(size), *words[:size]) for size in sizes]
    ngrams = array(*(when(col("position") >= 0, ngram) for ngram in hashes))
    windows = windows.select("*", posexplode(ngrams).alias("size_no", "gram"))
    return windows.withColumn("size", lit(list(sizes))[col("size_no")])


def _find_candidate_bands(hits: DataFrame) -> DataFrame:
    """Group nearby diagonals into bands and return those with at least ``min_votes`` hits.

    No group spans more than one document. Any match with a hit in a band lies between the
    diagonals ``lowest`` and ``highest``.
    """
    keys = ["row_key", "template_no"]
    limit_cols = ["length", "edits", "min_votes"]
    diagonal = expr("position - template_position AS diagonal")
    passage = F.min("passage").alias("passage")
    diagonals = hits.repartition(*keys).groupBy(*keys, *limit_cols, diagonal)
    diagonals = diagonals.agg(count("*").alias("votes"), passage)
    window_spec = Window.partitionBy(*keys).orderBy("diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(window_spec) > col("edits")
    return (
        diagonals.withColumn("band", count_if(is_new_band).over(window_spec))
        .groupBy(*keys, "band", *limit_cols)
        .agg(
            F.sum("votes").alias("votes"),
            expr("int(min(diagonal) - edits) AS lowest"),
            expr("int(max(diagonal) + edits) AS highest"),
            passage,
        )
        .filter("votes >= min_votes")
        .select(*keys, "length", "lowest", "highest", "passage")
    )


def _with_passages(bands: DataFrame, texts: DataFrame) -> DataFrame:
    """Set ``passage`` on each materialized band to all the words its match could cover."""
    is_phrase = col("length") <= NGRAM_SIZE
    notices = bands.filter(~is_phrase).drop("passage")
    passage_expr = (
        "slice(words, greatest(lowest, 0) + 1, highest + length - greatest(lowest, 0))"
    )
    notice_passages = (
        compute_once(
            semi_join_on_row_key(texts, notices), "words", _split_words("text")
        )
        .join(broadcast_if_small(notices), "row_key")
        .select(*notices.columns, expr(passage_expr).alias("passage"))
    )
    return (
        bands.filter(is_phrase).unionByName(notice_passages.distinct()).drop("length")
    )


def _verify_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [
            _match_span(**batch.slice(row, 1).to_pylist()[0])
            for row in range(batch.num_rows)
        ]
        if spans := [span for span in spans if span]:
            yield pa.RecordBatch.from_pylist(spans)


def _match_span(
    row_key: dict,
    label: str,
    words: list,
    edits: int,
    lowest: int,
    highest: int,
    passage: list,
    **_,
) -> dict | None:
    offset = max(lowest, 0)
    distance, start, end = align(words, passage, (lowest - offset, highest - offset))
    if distance > edits:
        return None
    return {
        "row_key": row_key,
        "label": label,
        "template": " ".join(words),
        "first_word": offset + start,
        "last_word": offset + end - 1,
        "similarity": 1 - distance / len(words),
    }


def align(
    template: Sequence[str], text: Sequence[str], band: tuple[int, int] | None = None
) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the span of ``text`` closest to ``template``.

    Words match only on diagonals within ``band`` (inclusive), so that neighbouring bands do not
    report the same span.

    Each dynamic programming cell stores ``distance * edit_cost + start``, which tracks the start
    of the alignment along with its distance.
    """
    word_ids = {word: word_id for word_id, word in enumerate(template)}
    text_ids = np.array([word_ids.get(word, -1) for word in text])
    edit_cost = len(text) + 1
    costs = np.arange(edit_cost)
    insertion_costs = np.arange(edit_cost) * edit_cost
    min_diag, max_diag = band or (-len(template), len(text))
    for position, word in enumerate(template):
        diagonals = np.arange(len(text)) - position
        mismatch = (
            (text_ids != word_ids[word])
            | (diagonals < min_diag)
            | (diagonals > max_diag)
        )
        substitution_costs = costs[:-1] + edit_cost * mismatch
        costs = costs + edit_cost
        costs[1:] = np.minimum(costs[1:], substitution_costs)
        costs = np.minimum.accumulate(costs - insertion_costs) + insertion_costs
    end = int(costs.argmin())
    return *divmod(int(costs[end]), edit_cost), end
