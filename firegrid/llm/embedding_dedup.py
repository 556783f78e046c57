"""Find near-duplicate embeddings using random projection LSH with multiple hash tables.

A random hyperplane separates two vectors with probability equal to their angle divided by pi
(Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002). Only the projection
sign bits are shuffled into buckets; full vectors are shuffled only for candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, expr, posexplode, xxhash64

from firegrid.llm.buckets import (
    BUCKET_ROWS,
    SKETCH_BITS,
    MAX_SKETCH_MISS_FRACTION,
    group_dense_buckets,
    flag_oversized_buckets,
    pack_bits,
    group_by_sketch,
)
from firegrid.llm.linking import PACK_ROWS, Pack, link_items
from firegrid.llm.texts import digest, matrix_to_list_array
from firegrid.operators.frames import union_all

MIN_BITS, MAX_BITS = 8, 31
MEAN_BUCKET_ROWS = 128
_CHUNK_ROWS = 1024


@dataclass(frozen=True)
class CosineSettings:
    """Similarity threshold and LSH settings for embedding deduplication.

    A pair exactly at the ``threshold`` is found with probability at least ``recall``, regardless of
    input size. Buckets with more than ``bucket_rows`` vectors are compared in blocks.
    """

    threshold: float = 0.9
    recall: float = 0.999
    seed: int = 0
    bucket_rows: int = BUCKET_ROWS
    pack_rows: int = PACK_ROWS

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold and the recall must lie strictly between 0 and 1"
            )

    @property
    def flip_chance(self) -> float:
        """The probability that a random hyperplane separates a pair at the threshold."""
        return math.acos(self.threshold) / math.pi


def cosine_components(
    vectors: DataFrame,
    settings: CosineSettings = CosineSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find connected components by linking vectors whose cosine similarity meets the threshold.

    The result has one row per input row, with the id, ``n_links`` (the number of other rows linked
    directly), ``component_id`` (the smallest id in the component) and ``kept`` (true for one row
    per component, which has that id). Every link is verified in double precision.

    Vectors that are null, empty or zero, or contain null or non-finite values, are never linked.
    Vectors of different dimensions are never linked to each other. Identical rows are treated as
    duplicates. Null ids sort last within a component. Empty input returns no rows.
    """
    items = vectors.select(
        col(id_col).alias("id"), col(vector_col).cast("array<double>").alias("value")
    )
    measure = _CosineMeasure(
        settings.threshold, settings.seed, *choose_lsh_params(items.count(), settings)
    )
    components = link_items(
        items,
        measure,
        lambda nodes: _find_candidate_groups(nodes, settings),
        settings.pack_rows,
    )
    return components.select(
        col("id").alias(id_col),
        "n_links",
        col("class_id").alias("component_id"),
        "kept",
    )


def choose_lsh_params(num_rows: int, settings: CosineSettings) -> tuple[int, int]:
    """Return the bits per table and the table count that keep buckets small and meet the recall."""
    bits = min(max((num_rows // MEAN_BUCKET_ROWS).bit_length(), MIN_BITS), MAX_BITS)
    max_miss_rate = (1 - MAX_SKETCH_MISS_FRACTION) * (1 - settings.recall)
    return bits, math.ceil(
        math.log(max_miss_rate) / math.log1p(-((1 - settings.flip_chance) ** bits))
    )


def _find_candidate_groups(nodes: DataFrame, settings: CosineSettings) -> DataFrame:
    hash_codes = nodes.select(
        "node", "sketch", posexplode("codes").alias("table", "code")
    )
    members = hash_codes.select(
        "node", "sketch", xxhash64("table", "code").alias("bucket")
    )
    members = flag_oversized_buckets(
        members, settings.bucket_rows, settings.flip_chance
    )
    block_pairs = _in_blocks(members.filter("NOT dense"), settings.bucket_rows)
    small_buckets = union_all([members.filter("size IS NULL"), block_pairs])
    sketch_groups = group_by_sketch(
        small_buckets, settings.flip_chance, settings.recall
    )
    return sketch_groups.unionByName(group_dense_buckets(members))


def _in_blocks(oversized: DataFrame, bucket_rows: int) -> DataFrame:
    """Split each oversized bucket into blocks and create a smaller bucket per pair of blocks."""
    return (
        oversized.withColumn("blocks", ceil(2 * col("size") / bucket_rows))
        .withColumn("own", expr("pmod(xxhash64(node), blocks)"))
        .withColumn("other", expr("explode(sequence(0, blocks - 1))"))
        .filter("own != other")
        .selectExpr(
            "node",
            "sketch",
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS bucket",
        )
    )


@dataclass(frozen=True)
class _CosineMeasure:
    """Cosine similarity implementation of ``linking.SimilarityMeasure``."""

    threshold: float
    seed: int
    bits: int
    tables: int

    def describe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _CHUNK_ROWS):
                yield self._describe(batch.slice(start, _CHUNK_ROWS))

    def _describe(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        dims = chunk["value"].value_lengths().fill_null(0).to_numpy()
        signs = np.zeros((len(chunk), SKETCH_BITS + self.tables * self.bits), bool)
        digests = np.full(len(chunk), None)
        for dim in np.unique(dims[dims > 0]):
            indices = np.flatnonzero(dims == dim)
            unit_vectors = _unit_vectors(chunk["value"].take(indices))
            is_valid = np.isfinite(unit_vectors).all(axis=1)
            indices, unit_vectors = indices[is_valid], unit_vectors[is_valid]
            rng = np.random.default_rng([self.seed, dim])
            hyperplanes = rng.standard_normal((dim, signs.shape[1]))
            signs[indices] = unit_vectors @ hyperplanes > 0
            digests[indices] = [digest(vector) for vector in unit_vectors]
        sketch_bits, code_bits = np.split(signs, [SKETCH_BITS], axis=1)
        codes = code_bits.reshape(-1, self.tables, self.bits) @ 2 ** np.arange(
            self.bits, dtype=np.int32
        )
        return pa.record_batch(
            {name: chunk[name] for name in ("row_no", "id", "row_key")}
            | {
                "digest": pa.array(digests, pa.binary()),
                "n_bytes": 8 * dims.astype(np.int64),
                "sketch": matrix_to_list_array(pack_bits(sketch_bits)),
                "codes": matrix_to_list_array(codes),
            }
        )

    def pack(self, values: pa.Array, sample: pa.Array) -> list[Pack]:
        """Pack vectors by dimension, marking those near the centroid as a clique.

        By the triangle inequality, vectors within half the threshold angle of it are all linked.
        """
        clique_threshold = math.cos(math.acos(self.threshold) / 2) + 1e-9
        dims = values.value_lengths().to_numpy()
        packs = []
        for dim in np.unique(dims):
            indices = np.flatnonzero(dims == dim)
            unit_vectors = _unit_vectors(values.take(indices))
            sample_vectors = sample.filter(sample.value_lengths().to_numpy() == dim)
            centroid = (
                _unit_vectors(sample_vectors) if sample_vectors else unit_vectors
            ).sum(axis=0)
            in_clique = unit_vectors @ centroid > clique_threshold * np.linalg.norm(
                centroid
            )
            for mask, clique_id in ((in_clique, digest(centroid)), (~in_clique, None)):
                if mask.any():
                    payload = np.append(dim, unit_vectors[mask]).tobytes()
                    packs.append(Pack(indices[mask], payload, clique_id))
        return packs

    def linked(self, left: bytes, right: bytes) -> np.ndarray:
        a, b = (
            data[1:].reshape(-1, int(data[0]))
            for data in map(np.frombuffer, (left, right))
        )
        if a.shape[1] != b.shape[1]:
            return np.zeros((len(a), len(b)), bool)
        return a @ b.T >= self.threshold


def _unit_vectors(values: pa.Array) -> np.ndarray:
    """L2-normalize vectors of equal dimension. Zero or non-finite vectors produce NaN."""
    vectors = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)
    with np.errstate(invalid="ignore"):
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
