"""Jaccard similarity join on word n-grams, using the Chosen Path algorithm.

Sets are recursively bucketed by sampled MinHash values until the buckets are small enough for
brute-force comparison. Independent runs are added until the target recall is guaranteed
(Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join", 2018).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from firegrid.llm import texts
from firegrid.llm.buckets import (
    BUCKET_ROWS,
    SKETCH_BITS,
    MAX_SKETCH_MISS_FRACTION,
    binomial_pmf,
    group_dense_buckets,
    flag_oversized_buckets,
    pack_bits,
    group_by_sketch,
)
from firegrid.llm.linking import PACK_ROWS, Pack, link_items
from firegrid.llm.rows import with_row_key
from firegrid.operators.frames import union_all
from firegrid.operators.hot_keys import broadcast_if_small
from firegrid.sources.storage import materialize

SAMPLES = 64
PLANNED_DEPTH = 6
_BLOCK = 2048
_HASH_MULTIPLIERS = texts.splitmix64(np.arange(SKETCH_BITS)) | np.uint64(1)


@dataclass(frozen=True)
class JoinSettings:
    """Similarity threshold and candidate search settings for the join.

    A pair exactly at ``threshold`` is found with probability at least ``recall``; more similar
    pairs are missed far less often. Buckets of up to ``bucket_rows`` sets are searched by brute
    force.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    bucket_rows: int = BUCKET_ROWS
    pack_rows: int = PACK_ROWS

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                "need a threshold in (0, 1], a recall in (0, 1) and a shingle size"
            )
        if (1 - self.threshold) ** SAMPLES > (1 - self.recall) / 100:
            raise ValueError(
                f"{SAMPLES} samples cannot reach this recall at so low a threshold"
            )


def jaccard_clusters(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster documents whose shingle sets meet the Jaccard similarity threshold.

    Returns one row per input row with the id, ``class_id`` (the smallest id in the cluster),
    ``n_links`` (the number of other rows matched directly) and ``kept`` (true for one row per
    cluster, which has that smallest id). Every match is verified against the full shingle sets.

    Words are lowercased runs of letters and digits. A text shorter than the shingle size is a
    single shingle, and a text without words matches only equal texts. Null text is treated as
    empty. Duplicate rows match each other, null ids sort last within a cluster, and empty input
    produces empty output.
    """
    clustered = _link_documents(docs, settings, id_col, text_col)
    return clustered.select(col("id").alias(id_col), "class_id", "n_links", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the row that ``jaccard_clusters`` keeps for each cluster, with all input columns."""
    keep_flags = _link_documents(docs, settings, id_col, text_col).groupBy("row_key")
    keep_flags = keep_flags.agg(
        bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay")
    )
    duplicates = materialize(keep_flags.filter("NOT all_stay"), "surplus")
    rows = with_row_key(docs, id_col, texts.clean_text(text_col))
    deduped = rows.join(
        broadcast_if_small(duplicates.select("row_key")), "row_key", "left_anti"
    )
    if not (repeated_keys := duplicates.filter("one_stays")).isEmpty():
        repeated_rows = rows.join(
            broadcast_if_small(repeated_keys), "row_key", "left_semi"
        )
        deduped = deduped.unionByName(repeated_rows.dropDuplicates(["row_key"]))
    return deduped.select("row.*")


def runs_needed(settings: JoinSettings, depth: int) -> int:
    """Return the number of runs needed to reach the target recall with at most ``depth`` splits.

    For a pair at the threshold, the number of matching MinHash samples is binomially distributed.
    Each split selects ``1 / threshold`` samples on average. The pair survives if it matches on one
    of them and also survives the remaining splits in that branch.
    """
    pmf = binomial_pmf(SAMPLES, settings.threshold)
    match_fraction, survival_prob = np.arange(SAMPLES + 1) / SAMPLES, 1.0
    min_branches, extra_prob = divmod(1 / settings.threshold, 1)
    for _ in range(depth):
        branch_prob = match_fraction * survival_prob
        survival_prob = 1 - (1 - branch_prob) ** min_branches * (
            1 - extra_prob * branch_prob
        )
    max_miss_prob = (1 - MAX_SKETCH_MISS_FRACTION) * (1 - settings.recall)
    return next(
        runs for runs in count(1) if pmf @ (1 - survival_prob) ** runs <= max_miss_prob
    )


def _link_documents(
    docs: DataFrame, settings: JoinSettings, id_col: str, text_col: str
) -> DataFrame:
    items = docs.select(
        col(id_col).alias("id"), texts.clean_text(text_col).alias("value")
    )
    measure = _JaccardMeasure(settings.threshold, settings.shingle_words)
    return link_items(
        items,
        measure,
        lambda nodes: _find_candidate_groups(nodes, settings),
        settings.pack_rows,
    )


def _find_candidate_groups(nodes: DataFrame, settings: JoinSettings) -> DataFrame:
    """Find candidate groups with parallel runs, adding runs if paths exceed the planned depth."""
    bit_flip_prob = (1 - settings.threshold) / 2
    small_buckets = []
    dense_groups = []
    runs_done = 0
    max_depth = PLANNED_DEPTH
    while runs_done < (runs := runs_needed(settings, max_depth)):
        roots = sequence(lit(runs_done), lit(runs - 1))
        frontier = nodes.withColumn("bucket", explode(roots))
        for depth in count(1):
            members = _split_buckets(frontier, settings.threshold)
            members = flag_oversized_buckets(
                members, settings.bucket_rows, bit_flip_prob
            )
            small_buckets.append(members.filter("size IS NULL"))
            dense_groups.append(group_dense_buckets(members))
            frontier = materialize(members.filter("NOT dense"), "paths")
            if frontier.isEmpty():
                break
        runs_done, max_depth = runs, max(max_depth, depth)
    sketch_groups = group_by_sketch(
        union_all(small_buckets), bit_flip_prob, settings.recall
    )
    return union_all([sketch_groups, *dense_groups])


def _split_buckets(frontier: DataFrame, threshold: float) -> DataFrame:
    """Split each bucket on the MinHash samples selected by its id, which is its path's hash."""
    n_branches = floor(1 / threshold + pmod(xxhash64("bucket"), lit(2**20)) / 2**20)
    child_bucket_expr = (
        f"xxhash64(choice, codes[int(pmod(choice, {SAMPLES}))]) AS bucket"
    )
    return (
        frontier.withColumn("branch", explode(sequence(lit(1), n_branches)))
        .withColumn("choice", xxhash64("bucket", "branch"))
        .selectExpr("node", "sketch", "codes", child_bucket_expr)
    )


class _DeltaEncodedSets(NamedTuple):
    """Shingle sets encoded as symmetric differences (deltas) from a ``centre`` set.

    ``shingles`` holds the concatenated deltas and ``counts`` the length of each delta.
    """

    centre: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray
    shingles: np.ndarray

    def to_bytes(self) -> bytes:
        return np.concatenate([[len(self.centre), len(self.sizes)], *self]).tobytes()

    @staticmethod
    def from_bytes(payload: bytes) -> _DeltaEncodedSets:
        data = np.frombuffer(payload, np.int64)
        return _DeltaEncodedSets(*np.split(data[2:], np.cumsum(data[[0, 1, 1]])))

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def count_among(self, shingles: np.ndarray) -> np.ndarray:
        mask = np.isin(self.shingles, shingles)
        return np.bincount(self.owners()[mask], minlength=len(self.counts))

    def matrices(self, columns: np.ndarray) -> Iterator[np.ndarray]:
        """Yield indicator matrix blocks marking which sorted ``columns`` are in each delta."""
        mask = np.isin(self.shingles, columns)
        row = self.owners()[mask]
        column = np.searchsorted(columns, self.shingles[mask])
        for start in range(0, len(columns), _BLOCK):
            matrix = np.zeros(
                (len(self.counts), min(_BLOCK, len(columns) - start)), np.float32
            )
            in_block = (start <= column) & (column < start + _BLOCK)
            matrix[row[in_block], column[in_block] - start] = 1
            yield matrix


@dataclass(frozen=True)
class _JaccardMeasure:
    """Jaccard similarity over text shingles, implementing ``linking.SimilarityMeasure``."""

    threshold: float
    shingle_words: int

    def describe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in texts.rebatch_by_size(batches, "value"):
            sets = self._sets(chunk["value"])
            minhashes = np.stack([_min_hashes(shingles) for shingles in sets])
            yield pa.record_batch(
                {name: chunk[name] for name in ("row_no", "id", "row_key")}
                | {
                    "digest": [texts.digest(shingles) for shingles in sets],
                    "n_bytes": pc.binary_length(chunk["value"]).cast(pa.int64()),
                    "sketch": texts.matrix_to_list_array(
                        pack_bits(minhashes * _HASH_MULTIPLIERS >> 63 == 1)
                    ),
                    "codes": texts.matrix_to_list_array(
                        (minhashes[:, :SAMPLES] >> 32).astype(np.int32)
                    ),
                }
            )

    def pack(self, values: pa.Array, sample: pa.Array) -> list[Pack]:
        """Delta-encode each set against a centre of the shingles found in most sampled sets.

        Jaccard distance is a metric, so by the triangle inequality the sets close enough to the
        centre form a clique.
        """
        sets = self._sets(values)
        sample_sets = sets if sample == values else self._sets(sample)
        shingles, doc_freq = np.unique(np.concatenate(sample_sets), return_counts=True)
        centre = shingles[2 * doc_freq > len(sample_sets)]
        deltas = [
            np.setxor1d(shingle_set, centre, assume_unique=True) for shingle_set in sets
        ]
        sizes, counts = (
            np.array([len(array) for array in arrays]) for arrays in (sets, deltas)
        )
        union_sizes = (sizes + len(centre) + counts) // 2
        in_clique = (union_sizes - 2 * counts) / union_sizes >= self.threshold
        packs = []
        for mask, clique in ((in_clique, texts.digest(centre)), (~in_clique, None)):
            if len(members := np.flatnonzero(mask)):
                flat_deltas = np.concatenate([deltas[member] for member in members])
                payload = _DeltaEncodedSets(
                    centre, sizes[members], counts[members], flat_deltas
                ).to_bytes()
                packs.append(Pack(members, payload, clique))
        return packs

    def linked(self, left: bytes, right: bytes) -> np.ndarray:
        """Return a boolean matrix of the pairs across two packs that meet the threshold.

        The symmetric difference of two sets is the XOR of their two deltas and the symmetric
        difference of their centres.
        """
        a = _DeltaEncodedSets.from_bytes(left)
        b = _DeltaEncodedSets.from_bytes(right)
        centre_diff = np.setxor1d(a.centre, b.centre, assume_unique=True)
        net_diff_a, net_diff_b = (
            side.counts - 2 * side.count_among(centre_diff) for side in (a, b)
        )
        diff_sizes = len(centre_diff) + net_diff_a[:, None] + net_diff_b
        common = np.intersect1d(a.shingles, b.shingles)
        in_centre_diff = np.isin(common, centre_diff)
        for columns, weight in (
            (common[~in_centre_diff], -2),
            (common[in_centre_diff], 2),
        ):
            for in_a, in_b in zip(a.matrices(columns), b.matrices(columns)):
                diff_sizes += weight * (in_a @ in_b.T).astype(np.int32)
        total_sizes = a.sizes[:, None] + b.sizes
        return (total_sizes - diff_sizes) / (total_sizes + diff_sizes) >= self.threshold

    def _sets(self, values: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. Every text has at least one."""
        data, offsets = texts.flatten_bytes(pc.utf8_lower(values))
        words = texts.hash_words(data, offsets)
        ngrams = texts.hash_ngrams(words.hashes, self.shingle_words).view(np.int64)
        sets = []
        for (first, last), (start, end) in zip(
            pairwise(words.bounds), pairwise(offsets)
        ):
            if last - first >= self.shingle_words:
                shingles = np.sort(ngrams[first : last - self.shingle_words + 1])
                sets.append(shingles[np.append(True, shingles[1:] != shingles[:-1])])
            else:
                content = words.hashes[first:last] if last > first else data[start:end]
                sets.append(np.frombuffer(texts.digest(content), np.int64, 1))
        return sets


def _min_hashes(shingles: np.ndarray) -> np.ndarray:
    """Return the MinHash signature: the minimum shingle under each of ``SKETCH_BITS`` hashes."""
    shingles = shingles.view(np.uint64)
    if len(shingles) > _BLOCK:
        blocks = np.split(shingles, range(_BLOCK, len(shingles), _BLOCK))
        return _min_hashes(np.concatenate([_min_hashes(block) for block in blocks]))
    ranks = _HASH_MULTIPLIERS.astype(np.uint32)[:, None] * shingles.astype(np.uint32)
    return shingles[ranks.argmin(axis=1)]
