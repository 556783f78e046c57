"""Detect benchmark contamination in documents using only built-in Spark functions.

Sliding word windows are hashed to 64-bit SimHash fingerprints. Benchmark item fingerprints are
indexed by bit blocks, so a lookup finds all matches within a Hamming radius (Norouzi, Punjani and
Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012). Each match is then verified
by comparing weighted shingles of the surrounding text.

A single edit can move a fingerprint beyond any useful radius. Window sizes are therefore derived
from the threshold: every passage that meets it contains at least one unmodified window of the
item, so there are no false negatives.

The index is broadcast, so the search scans the corpus and shuffles only the matches. A second scan
fetches the text of the matched documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    floor,
    get,
    inline,
    least,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from firegrid.llm.rows import with_row_key, row_key, row_number, semi_join_on_row_key
from firegrid.operators.frames import compute_once, empty_dataframe, union_all
from firegrid.operators.hot_keys import (
    broadcast_if_small,
    lookup_join,
    with_key_aggregates,
)
from firegrid.sources.storage import materialize

# The 64 SimHash bit counters are packed into eight bigints, one byte per counter.
_LANES = [f"lane{lane}" for lane in range(8)]
_LOW_BITS = 0x0101010101010101
_FEATURES_PER_STEP = 8
_ROW_KEY_TYPE = "struct<id: bigint, value: bigint>"
_NEAR_MATCH_FIELDS = {"row_key": _ROW_KEY_TYPE, "item_no": "bigint", "start": "int"}
_HIT_FIELDS = {"row_key": _ROW_KEY_TYPE, "position": "int", "gram": "bigint"}
# Weights are integers, so their sums do not depend on shingle order.
_FULL_WEIGHT = math.lcm(*range(1, 26))
# Tolerance so that rounding errors do not drop a passage exactly at the threshold.
_EPSILON = 1e-6


class _ScanConfig(NamedTuple):
    """The window ``stride``, feature n-gram length ``gram`` and window ``sizes``, all in words."""

    stride: int
    gram: int
    sizes: tuple[int, ...]

    def size_within(self, span_length: Column) -> Column:
        """Return the largest size with a full window in any ``span_length``-word span, or null."""
        valid_sizes = F.filter(
            lit(list(self.sizes)), lambda size: size + self.stride - 1 <= span_length
        )
        return array_max(valid_sizes)


# Each size in use adds lookups at every start position, so the wide scan has only a few sizes.
_WIDE_SCAN = _ScanConfig(4, 2, (6, 14, 32, 64, 128))
_NARROW_SCAN = _ScanConfig(1, 1, tuple(range(1, 11)))


@dataclass(frozen=True)
class LeakSettings:
    """Match criteria and search settings for leak detection.

    Fingerprints within Hamming distance ``radius`` are candidates, and are split into ``blocks``
    for lookup. An index larger than ``index_rows`` is broadcast in shards, with one scan per shard.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 9
    blocks: int = 5
    index_rows: int = 1_000_000

    def __post_init__(self) -> None:
        if not (2 <= self.blocks <= 64 and self.radius >= 0 and self.shingle_words > 0):
            raise ValueError(
                "need 2 to 64 blocks, a radius of 0 or more and a shingle size"
            )
        if not 0 < self.threshold <= 1:
            raise ValueError("need a threshold above 0 and of at most 1")

    @property
    def block_bits(self) -> list[tuple[int, int]]:
        """The bit offset and width of each block."""
        bounds = [64 * block // self.blocks for block in range(self.blocks + 1)]
        return [(start, end - start) for start, end in pairwise(bounds)]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = LeakSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the best-matching passage for each benchmark item found in each document.

    ``benchmark`` has the columns ``item_id`` and ``text``. The result has the document's
    ``row_key``, ``item_id``, ``first_word`` (zero-based), ``passage`` and ``similarity``, the
    weighted Jaccard similarity of the passage and item shingles. Each of the item's shingles is
    weighted by the inverse of the number of items containing it, which downweights shared
    instructions. All other shingles have weight 1.

    Words are lowercased alphanumeric tokens, and a passage is a contiguous span of any length.
    Every item with a passage that meets the threshold is found; items shorter than a shingle
    require an exact match. Items with identical words are deduplicated, keeping the smallest id.
    Null texts and texts without words never match. Ties go to the earliest, then shortest, passage.
    """
    items = benchmark.groupBy(_split_words("text").alias("words")).agg(
        F.min("item_id").alias("item_id")
    )
    items = items.withColumn(
        "width", least(F.size("words"), lit(settings.shingle_words))
    )
    items = materialize(
        items.filter("size(words) > 0").withColumn("item_no", row_number()), "items"
    )
    widths = [width for (width,) in items.select("width").distinct().collect()] or [1]
    shingles = materialize(
        _compute_shingle_weights(items, widths, settings), "item-shingles"
    )
    texts = docs.select(row_key(id_col, text_col), col(text_col).alias("text"))

    near = materialize(
        _find_fingerprint_matches(
            texts, _item_windows(items, shingles, settings), settings
        ),
        "near",
    )
    texts = materialize(semi_join_on_row_key(texts, near), "paired-texts")
    hits = _find_shingle_hits(texts, shingles, widths, settings)
    candidates = materialize(
        _filter_candidates(near, hits, shingles, settings), "candidates"
    )
    candidate_docs = compute_once(
        semi_join_on_row_key(texts, candidates), "words", _split_words("text")
    ).drop("text")
    pairs = candidate_docs.join(broadcast_if_small(candidates), "row_key")
    return materialize(_verify_candidates(pairs, shingles, settings), "leaks")


def flag_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = LeakSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``contaminated`` flag, ``n_items`` and best match for each input row.

    The best match is given by ``item_id``, ``first_word`` and ``similarity`` as in ``find_leaks``,
    or nulls for clean rows. Ties go to the earlier passage, then to the smaller item id. Duplicate
    rows and null ids are evaluated like any other row. Empty input returns no rows, and an empty
    benchmark marks every document as clean.
    """
    best_match_sql = "min(struct(-similarity, first_word, item_id, similarity)) AS best"
    leaks = find_leaks(docs, benchmark, settings, id_col, text_col).groupBy("row_key")
    leaks = leaks.agg(F.count("*").alias("n_items"), expr(best_match_sql))
    doc_keys = docs.select(col(id_col).alias("id"), row_key(id_col, text_col))
    return doc_keys.join(leaks, "row_key", "left").select(
        col("id").alias(id_col),
        col("best").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.item_id",
        "best.first_word",
        "best.similarity",
    )


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = LeakSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``flag_leaks`` marks as contaminated, preserving all input columns."""
    leaked_keys = (
        find_leaks(docs, benchmark, settings, id_col, text_col)
        .select("row_key")
        .distinct()
    )
    leaked_keys = broadcast_if_small(materialize(leaked_keys, "leaked"))
    return (
        with_row_key(docs, id_col, text_col)
        .join(leaked_keys, "row_key", "left_anti")
        .select("row.*")
    )


def _split_words(text: str) -> Column:
    lowered = lower(col(text).cast("string"))
    return regexp_extract_all(lowered, lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _with_ngrams(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode ``words`` into n-grams of each width, adding ``position``, ``size`` and hash ``gram``."""
    words = [get("words", col("position") + offset) for offset in range(max(widths))]
    ngrams = [
        struct(
            lit(size).alias("size"), xxhash64(lit(size), *words[:size]).alias("gram")
        )
        for size in widths
    ]
    positions = expr("explode(sequence(0, greatest(size(words) - 1, 0)))")
    return texts.withColumn("position", positions).select("*", inline(array(*ngrams)))


def _compute_shingle_weights(
    items: DataFrame, widths: Sequence[int], settings: LeakSettings
) -> DataFrame:
    """Return each item's distinct shingles with their first ``position`` and their ``weight``.

    The highest-weighted shingles are flagged as anchors: the rest cannot meet the threshold without
    them. A shingle is flagged as rare if it has the same weight as an anchor.
    """
    shingles = _with_ngrams(items, widths).filter(
        "size = width AND position + width <= size(words)"
    )
    text = expr("array_join(slice(words, position + 1, width), ' ')")
    shingles = shingles.withColumn("text", text).groupBy(
        "item_no", "item_id", "width", "gram", "text"
    )
    shingles = shingles.agg(F.min("position").alias("position"))
    weight = expr(f"{_FULL_WEIGHT} div count(*)")
    by_item = Window.partitionBy("item_no")

    def reaches_threshold(*order_cols: str) -> Column:
        return (
            F.sum("weight").over(by_item.orderBy(*order_cols)) / col("total")
            >= settings.threshold
        )

    return (
        with_key_aggregates(shingles, "text", "item_no", {"weight": weight})
        .withColumn("total", F.sum("weight").over(by_item))
        .withColumns(
            {
                "is_anchor": reaches_threshold("weight", "gram"),
                "is_rare": reaches_threshold("weight"),
            }
        )
    )


def _item_windows(
    items: DataFrame, shingles: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Choose each item's scan ``stride``, window size (``own_size``) and window ``starts``.

    Wide windows cover only rare shingles, so a shared instruction does not match a document to
    every item containing it. If a matching passage is not guaranteed to contain an unmodified wide
    window, the item falls back to narrow windows on its anchors.
    """
    item_stats = shingles.groupBy("item_no", "total").agg(
        expr("max(weight) AS heaviest"),
        expr("sum(if(is_rare, 0, weight)) AS common"),
        expr("sort_array(collect_list(position) FILTER (WHERE is_rare)) AS rare"),
        expr("collect_list(position) FILTER (WHERE is_anchor) AS anchors"),
    )
    sized_items = compute_once(
        items.join(item_stats, "item_no"), "break_cost", _min_break_penalty()
    )
    sized_items = compute_once(
        sized_items, "intact", _min_contiguous_words(settings.threshold)
    )
    sized_items = compute_once(
        sized_items, "wide", _WIDE_SCAN.size_within(col("intact"))
    )
    rare_starts_sql = (
        "filter(rare, (at, no) -> get(rare, no + wide - width) = at + wide - width)"
    )
    wide = _struct(
        stride=lit(_WIDE_SCAN.stride),
        own_size=col("wide"),
        starts=expr(rare_starts_sql),
    )
    narrow = _struct(
        stride=lit(_NARROW_SCAN.stride),
        own_size=_NARROW_SCAN.size_within(col("width")),
        starts=col("anchors"),
    )
    window_config = when(col("wide") >= col("width"), wide).otherwise(narrow)
    return materialize(
        sized_items.select("item_no", "words", inline(array(window_config))),
        "item-windows",
    )


def _min_break_penalty() -> Column:
    """Return the minimum number of unmatched shingles added by a break in the item's word order.

    A shingle spanning a break is unmatched if its words before the break occur only once in the
    item. The penalty is therefore the number of lengths below ``width`` with no repeated n-gram.
    """
    ngram_sql = "array_join(slice(words, at, length), ' ')"
    distinct_ngrams_sql = f"array_distinct(transform(sequence(1, size(words) - length + 1), at -> {ngram_sql}))"
    all_unique_sql = (
        f"length < width AND size({distinct_ngrams_sql}) = size(words) - length + 1"
    )
    return expr(f"size(filter(sequence(1, width), length -> {all_unique_sql}))")


def _min_contiguous_words(threshold: float) -> Column:
    """Return a lower bound, in words, on the longest run of rare shingles in a matching passage.

    The threshold limits the number of breaks. Breaks and common shingles split the required rare
    shingle weight into runs, and the longest run is at least the mean. The mean is minimized at
    either zero or the maximum number of breaks. Returns null if the break penalty is zero, since
    no bound exists in that case.
    """
    break_cost = nullif(col("break_cost"), lit(0)) * _FULL_WEIGHT
    max_breaks = floor(col("total") * (1 / threshold - 1) / break_cost + _EPSILON)
    num_runs = expr("size(array_except(rare, transform(rare, at -> at + 1)))")

    def mean_run_length(num_breaks: Column) -> Column:
        required_weight = threshold * (
            col("total") + num_breaks.cast("double") * break_cost
        ) - col("common")
        return required_weight / col("heaviest") / (num_runs + num_breaks)

    min_shingles = ceil(
        least(mean_run_length(lit(0)), mean_run_length(max_breaks)) - _EPSILON
    )
    return min_shingles + col("width") - 1


def _find_fingerprint_matches(
    texts: DataFrame, items: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Return document-item pairs with similar fingerprints and their ``starts`` in the document."""
    tokenized = texts.select("row_key", _split_words("text").alias("words"))
    matches = [empty_dataframe(texts.sparkSession, _NEAR_MATCH_FIELDS)]
    for scan in (_WIDE_SCAN, _NARROW_SCAN):
        matches += _find_similar_windows(
            tokenized, items.filter(col("stride") == scan.stride), scan, settings
        )
    pairs = union_all(matches).groupBy("row_key", "item_no")
    return pairs.agg(collect_set("start").alias("starts"))


def _find_similar_windows(
    texts: DataFrame, items: DataFrame, scan: _ScanConfig, settings: LeakSettings
) -> Iterator[DataFrame]:
    """Yield the materialized window matches within the Hamming radius for each index shard."""
    window_counts = dict(
        items.groupBy("own_size").agg(F.sum(F.size("starts"))).collect()
    )
    if not window_counts:
        return
    sizes = sorted(window_counts)
    windows = items.withColumn("offset", explode("starts")).selectExpr(
        "item_no", "own_size", "offset", "slice(words, offset + 1, own_size) AS words"
    )
    windows = fingerprint_windows(windows, sizes, sizes[-1], scan.gram).filter(
        "size = own_size"
    )
    windows = materialize(
        windows.select("item_no", "offset", "size", "fingerprint"), "item-prints"
    )
    probes = fingerprint_windows(texts, sizes, scan.stride, scan.gram)
    probes = probes.filter("start + size <= size(words)").drop("words")
    keys_per_window = sum(
        len(_bit_flip_masks(width, settings)) for _, width in settings.block_bits
    )
    num_shards = -(
        -sum(window_counts.values()) // max(settings.index_rows // keys_per_window, 1)
    )
    for shard in range(num_shards):
        index_shard = windows.filter(
            f"pmod(xxhash64(item_no, offset), {num_shards}) = {shard}"
        ).drop("offset")
        yield materialize(
            hamming_join(probes, index_shard, settings).select(*_NEAR_MATCH_FIELDS),
            "near-windows",
        )


def _find_shingle_hits(
    texts: DataFrame, shingles: DataFrame, widths: Sequence[int], settings: LeakSettings
) -> DataFrame:
    """Return one row per benchmark shingle occurrence in a document, even if items share it."""
    ngrams = _with_ngrams(
        texts.select("row_key", _split_words("text").alias("words")), widths
    )
    index = shingles.select("gram").distinct()
    num_shards = -(-index.count() // settings.index_rows)
    hits = [empty_dataframe(texts.sparkSession, _HIT_FIELDS)]
    for shard in range(num_shards):
        index_shard = broadcast(index.filter(f"pmod(gram, {num_shards}) = {shard}"))
        hits.append(
            materialize(ngrams.join(index_shard, "gram").select(*_HIT_FIELDS), "hits")
        )
    return union_all(hits)


def _filter_candidates(
    near: DataFrame, hits: DataFrame, shingles: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Keep ``near`` pairs whose weighted containment meets the threshold, adding hit positions."""
    item_shingles = shingles.select("item_no", "gram", "weight", "total")
    hit_positions = hits.groupBy("row_key", "gram").agg(
        collect_set("position").alias("places")
    )
    return (
        lookup_join(near.drop("starts"), item_shingles, ["item_no"], "row_key")
        .join(hit_positions.hint("merge"), ["row_key", "gram"])
        .groupBy("row_key", "item_no")
        .agg(
            expr("sum(weight) / max(total) AS share"),
            expr("sort_array(flatten(collect_list(places))) AS places"),
        )
        .filter(col("share") >= settings.threshold)
        .drop("share")
        .join(near.hint("merge"), ["row_key", "item_no"])
    )


def fingerprint_windows(
    texts: DataFrame, sizes: Sequence[int], stride: int, gram: int
) -> DataFrame:
    """Explode ``words`` into windows, adding ``start``, ``size`` and a SimHash ``fingerprint``.

    Features are hashes of ``gram`` consecutive words, and a fingerprint bit is set if it is set in
    a majority of the window's features. Windows that extend past the end of the text are padded
    with zero features. Windows with the same start share their bit counters and are computed in a
    single pass of generated code.
    """
    ngram_sql = ", ".join(f"get(words, at + {offset})" for offset in range(gram))
    df = (
        texts.withColumn(
            "features", expr(f"transform(words, (word, at) -> xxhash64({ngram_sql}))")
        )
        .withColumn(
            "start",
            expr(f"explode(sequence(0, greatest(size(words) - 1, 0), {stride}))"),
        )
        .withColumns(dict.fromkeys(_LANES, lit(0).cast("bigint")))
    )
    num_counted = 0
    for size in sizes:
        num_features = size - gram + 1
        for step_start in range(num_counted, num_features, _FEATURES_PER_STEP):
            df = _accumulate_bit_counts(
                df,
                range(step_start, min(step_start + _FEATURES_PER_STEP, num_features)),
            )
        df = df.withColumn(f"fingerprint{size}", _majority_bits(num_features))
        num_counted = num_features
    fingerprints = array(*(f"fingerprint{size}" for size in sizes))
    df = df.select(
        *texts.columns, "start", posexplode(fingerprints).alias("at", "fingerprint")
    )
    return df.withColumn("size", lit(list(sizes))[col("at")]).drop("at")


def _accumulate_bit_counts(rows: DataFrame, offsets: range) -> DataFrame:
    """Add the features at ``offsets`` to the bit counters.

    Passing the row through a generator first makes Spark codegen emit a separate Java method for
    this step. A single method for all steps would be too large for the JVM to compile.
    """
    features = {
        f"feature{offset}": expr(f"nvl(get(features, start + {offset}), 0L)")
        for offset in offsets
    }
    lane_sums = {
        lane: expr(
            " + ".join([lane, *(_bit_of_each_byte(name, bit) for name in features)])
        )
        for bit, lane in enumerate(_LANES)
    }
    rows = rows.select(inline(array(struct(*rows.columns))))
    return rows.withColumns(features).withColumns(lane_sums).drop(*features)


def _majority_bits(features: int) -> Column:
    """Compute the fingerprint by majority vote.

    Each counter is biased so that it reaches 64 if and only if it exceeds half the feature count.
    """
    bias = (63 - features // 2) * _LOW_BITS
    majority_flags = [_bit_of_each_byte(f"{lane} + {bias}", 6) for lane in _LANES]
    return expr(
        " | ".join(
            f"shiftleft({flags}, {bit})" for bit, flags in enumerate(majority_flags)
        )
    )


def _bit_of_each_byte(number: str, bit: int) -> str:
    return f"(shiftright({number}, {bit}) & {_LOW_BITS})"


def hamming_join(
    probes: DataFrame, indexed: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Join rows of equal ``size`` whose ``fingerprint`` values are within the Hamming radius.

    Any such pair has at least one block that differs in at most ``radius // blocks`` bits.
    ``indexed``, which must be small, is therefore keyed by all such variants of its blocks and
    broadcast. The result is not deduplicated: a pair appears once per matching block.
    """
    block_keys, variant_keys = [], []
    max_width = max(width for _, width in settings.block_bits)
    for block, (start, width) in enumerate(settings.block_bits):
        key_prefix = (
            f"shiftleft(bigint(size * {settings.blocks} + {block}), {max_width})"
        )
        block_keys.append(
            f"{key_prefix} | (shiftright(fingerprint, {start}) & {2**width - 1})"
        )
        masks = ", ".join(map(str, _bit_flip_masks(width, settings)))
        variant_keys.append(
            f"transform(array({masks}), flip -> ({block_keys[-1]}) ^ flip)"
        )
    index = indexed.withColumn(
        "key", expr(f"explode(concat({', '.join(variant_keys)}))")
    )
    # One array per key is much faster to read than rows scattered across the broadcast table.
    index = index.groupBy("key").agg(
        collect_set("fingerprint").alias("indexed_fingerprint")
    )
    indexed = indexed.withColumnRenamed("fingerprint", "indexed_fingerprint")
    return (
        probes.withColumn("key", expr(f"explode(array({', '.join(block_keys)}))"))
        .join(broadcast(index), "key")
        .withColumn("indexed_fingerprint", explode("indexed_fingerprint"))
        .filter(f"bit_count(fingerprint ^ indexed_fingerprint) <= {settings.radius}")
        .join(broadcast(indexed), ["size", "indexed_fingerprint"])
        .select(*probes.columns, *indexed.drop("size").columns)
    )


def _bit_flip_masks(width: int, settings: LeakSettings) -> list[int]:
    flip_counts = range(settings.radius // settings.blocks + 1)
    bits = [2**bit for bit in range(width)]
    return [
        sum(flipped) for count in flip_counts for flipped in combinations(bits, count)
    ]


def _verify_candidates(
    pairs: DataFrame, shingles: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Return each candidate pair's best passage if it meets the threshold.

    A passage with more than ``slack`` unmatched shingles cannot meet the threshold.
    """
    item_weights = shingles.groupBy("item_no", "item_id", "width", "total").agg(
        expr("map_from_entries(collect_list(struct(text, weight))) AS weights")
    )
    slack = ceil(col("total") / _FULL_WEIGHT * (1 / settings.threshold - 1))
    item_weights = materialize(
        item_weights.withColumn("slack", slack.cast("int")), "item-weights"
    )
    regions = _split_regions(lookup_join(pairs, item_weights, ["item_no"], "row_key"))
    return (
        compute_once(regions, "best", _best_span())
        .selectExpr(
            "row_key",
            "item_no",
            "item_id",
            "-best.loss AS similarity",
            "offset + best.first AS first_word",
            "array_join(slice(words, best.first + 1, best.length), ' ') AS passage",
        )
        .filter(col("similarity") >= settings.threshold)
        .groupBy("row_key", "item_no", "item_id")
        .agg(expr("min(struct(-similarity, first_word, passage, similarity)) AS best"))
        .select(
            "row_key", "item_id", "best.first_word", "best.passage", "best.similarity"
        )
    )


def _split_regions(pairs: DataFrame) -> DataFrame:
    """Split ``words`` at gaps that no match can span, keeping regions with a fingerprint match.

    A gap is measured by its distinct shingle count rather than its length. Checking its first few
    shingles is usually enough to short-circuit the test.
    """

    def exceeds_slack_sql(last: str) -> str:
        return (
            f"size(array_distinct({_shingles_sql('places[no - 1] + 1', last)})) > slack"
        )

    split_points_sql = f"""filter(sequence(0, size(places)), no -> CASE
        WHEN no IN (0, size(places)) THEN true
        WHEN places[no] - places[no - 1] - 1 <= slack THEN false
        WHEN {exceeds_slack_sql("places[no - 1] + 1 + slack")} THEN true
        ELSE {exceeds_slack_sql("places[no] - 1")} END)"""
    bounds_sql = """transform(sequence(1, size(cuts) - 1), no ->
        struct(places[cuts[no - 1]] AS first, places[cuts[no] - 1] AS last))"""
    has_match_sql = (
        "piece -> exists(starts, at -> at >= piece.first AND at <= piece.last)"
    )
    regions_sql = f"""inline(transform(filter({bounds_sql}, {has_match_sql}), piece -> struct(
        piece.first AS offset,
        slice(words, piece.first + 1, piece.last - piece.first + width) AS words)))"""
    return compute_once(pairs, "cuts", expr(split_points_sql)).selectExpr(
        "row_key",
        "item_no",
        "item_id",
        "width",
        "total",
        "weights",
        "slack",
        regions_sql,
    )


def _best_span() -> Column:
    """Return the ``loss`` (negated similarity), ``first`` word and ``length`` of the best span.

    Start positions are scanned in reverse through ``words``. A span's similarity changes only at
    the first occurrence of each shingle, so ``ahead`` tracks only those end positions, capped at
    the number a matching passage can contain. The cost is therefore linear in the word count, even
    for repetitive text.
    """
    reversed_shingles = expr(
        f"""reverse(transform({_shingles_sql("0", "size(words) - width")}, (text, at) ->
        struct(text AS text, at AS at, coalesce(try_element_at(weights, text), 0L) AS weight)))"""
    )

    def update_state(state: Column, start: Column) -> Column:
        def extend_span(acc: Column, end: Column) -> Column:
            intersection = acc.shared + end.weight
            union = acc.either + when(end.weight == 0, _FULL_WEIGHT).otherwise(0)
            span = _struct(
                loss=-intersection / union,
                first=start.at,
                length=end.at - start.at + col("width"),
            )
            return _struct(
                shared=intersection, either=union, best=least(acc.best, span)
            )

        other_shingles = F.filter(
            state.ahead, lambda shingle: shingle.text != start.text
        )
        lookahead = F.slice(
            concat(array(start), other_shingles), 1, F.size("weights") + col("slack")
        )
        initial_acc = _struct(shared=expr("0L"), either=col("total"), best=state.best)
        best = when(
            start.weight > 0, aggregate(lookahead, initial_acc, extend_span).best
        )
        return _struct(ahead=lookahead, best=best.otherwise(state.best))

    initial_state = _struct(
        ahead=array().cast("array<struct<text: string, at: int, weight: bigint>>"),
        best=_struct(loss=lit(0.0), first=lit(0), length=lit(0)),
    )
    return aggregate(reversed_shingles, initial_state, update_state).best


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _shingles_sql(first: str, last: str) -> str:
    """Build SQL for the ``width``-word shingles starting at positions ``first`` through ``last``."""
    shingle_sql = "array_join(slice(words, place + 1, width), ' ')"
    return f"transform(sequence({first}, {last}), place -> {shingle_sql})"
