"""Group LSH bucket members into near-duplicate candidates using only their 256-bit sketches.

Bucket members have the columns ``bucket``, ``node`` and ``sketch`` (four bigints). Each sketch bit
differs between two items independently, with a probability that decreases as similarity increases.
Candidate groups are returned as ``group``, ``node`` and ``size`` rows, never expanded into pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from firegrid.llm.texts import splitmix64
from firegrid.operators.hot_keys import lookup_join
from firegrid.sources.storage import materialize

SKETCH_BITS = 256
BUCKET_ROWS = 1024
# A bucket is dense if its mean pairwise Hamming distance is at most this multiple of the expected
# distance for a pair at the similarity threshold.
DENSE_SLACK = 1.4
# Fraction of the false negative budget allocated to the sketch filter; LSH gets the rest.
MAX_SKETCH_MISS_FRACTION = 0.1


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each row of ``SKETCH_BITS`` booleans into a sketch of int64 words."""
    return np.ascontiguousarray(np.packbits(bits, axis=1)).view(np.int64)


def binomial_pmf(trials: int, probability: float) -> np.ndarray:
    """Return the binomial probabilities of 0 to ``trials`` successes."""
    successes = range(trials + 1)
    return np.array(
        [
            math.comb(trials, k) * probability**k * (1 - probability) ** (trials - k)
            for k in successes
        ]
    )


def flag_oversized_buckets(
    members: DataFrame, bucket_rows: int, flip_prob: float
) -> DataFrame:
    """Add ``size`` and ``dense`` columns, which are null unless the bucket exceeds ``bucket_rows``.

    A dense bucket consists mostly of near-duplicates of one item. Further hashing cannot split it,
    so it is treated as a single group. Its mean pairwise distance is derived from per-bit
    frequencies, which avoids pairwise comparisons. ``flip_prob`` is the probability that a bit
    differs for a pair at the similarity threshold.
    """
    sizes = members.groupBy("bucket").agg(count("*").alias("size"))
    oversized = materialize(sizes.filter(col("size") > bucket_rows), "crowded")
    if oversized.isEmpty():
        return members.selectExpr("*", "bigint(NULL) AS size", "boolean(NULL) AS dense")
    bit_freqs = ", ".join(f"avg(bit_get(sketch[0], {bit}))" for bit in range(64))
    distance = expr(
        f"aggregate(array({bit_freqs}), 0D, (total, p) -> total + 2 * p * (1 - p)) / 64"
    )
    density = lookup_join(members, oversized, ["bucket"], "node").groupBy(
        "bucket", "size"
    )
    density = density.agg((distance <= flip_prob * DENSE_SLACK).alias("dense"))
    return lookup_join(
        members, materialize(density, "density"), ["bucket"], "node", "left"
    )


def group_dense_buckets(flagged_members: DataFrame) -> DataFrame:
    """Return each dense bucket as a single candidate group."""
    return flagged_members.filter("dense").selectExpr("bucket AS group", "node", "size")


def group_by_sketch(
    small_buckets: DataFrame, flip_prob: float, recall: float
) -> DataFrame:
    """Group the members of each bucket by sketch Hamming distance. Buckets must be small."""
    cdf = np.cumsum(binomial_pmf(SKETCH_BITS, flip_prob))
    radius = int(np.searchsorted(cdf, 1 - MAX_SKETCH_MISS_FRACTION * (1 - recall)))

    def group_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket"):
            nodes = batch["node"].to_numpy()
            sketches = batch["sketch"].flatten().to_numpy().view(np.uint64)
            sketches = sketches.reshape(len(nodes), -1).T.copy()
            labels = _find_representatives(batch["bucket"].to_numpy(), sketches, radius)
            # Derive the id from the members so the same group gets the same id in any bucket.
            group_ids = np.zeros(len(nodes), np.int64)
            sizes = np.bincount(labels)[labels]
            np.bitwise_xor.at(group_ids, labels, splitmix64(nodes).view(np.int64))
            groups = pa.record_batch(
                {"group": group_ids[labels], "node": nodes, "size": sizes}
            )
            yield groups.filter(sizes > 1)

    members = small_buckets.select("bucket", "node", "sketch").repartition("bucket")
    return members.sortWithinPartitions("bucket").mapInArrow(
        group_partition, "group long, node long, size long"
    )


def _find_representatives(
    buckets: np.ndarray, sketches: np.ndarray, radius: int
) -> np.ndarray:
    """Map each row to the first row of its connected component within its bucket.

    Rows must be sorted by bucket, and are linked if their sketches are within ``radius``. One
    vectorized pass compares every row with the first row of its bucket. This resolves two-row
    buckets and buckets of one item's near-duplicates, so only the rest need pairwise comparison.
    """
    _, starts, sizes = np.unique(buckets, return_index=True, return_counts=True)
    first_rows = np.repeat(starts, sizes)
    matches_first = _hamming_distances(sketches, sketches[:, first_rows]) <= radius
    labels = np.where(matches_first, first_rows, np.arange(len(buckets)))
    unresolved = (sizes > 2) & ~np.logical_and.reduceat(matches_first, starts)
    for start, end in zip(starts[unresolved], (starts + sizes)[unresolved]):
        words = sketches[:, start:end]
        adjacency = _hamming_distances(words[:, :, None], words[:, None, :]) <= radius
        if len(matched := np.flatnonzero(adjacency.sum(axis=1) > 1)):
            components, _ = first_connected_rows(adjacency[matched][:, matched])
            labels[start + matched] = start + matched[components]
    return labels


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distances between sketches whose 64-bit words lie along axis 0."""
    return np.bitwise_count(left ^ right).sum(axis=0, dtype=np.uint16)


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by column ``key`` so that no key spans multiple batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        keys = batch[key].to_numpy()
        if last_key_start := np.searchsorted(keys, keys[-1]):
            yield batch.slice(0, last_key_start)
        pending = [batch.slice(last_key_start)]
    yield from pending


def first_connected_rows(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of a boolean matrix with the first row of its connected component.

    Columns with no links are labeled with the row count as a sentinel.
    """
    sentinel = np.int32(len(linked))
    row_labels = np.arange(sentinel, dtype=np.int32)
    while True:
        col_labels = np.where(linked, row_labels[:, None], sentinel).min(axis=0)
        new_labels = np.minimum(
            row_labels, np.where(linked, col_labels, sentinel).min(axis=1)
        )
        if (new_labels == row_labels).all():
            return row_labels, col_labels
        np.minimum.at(new_labels, row_labels, new_labels.copy())
        row_labels = new_labels[new_labels]
