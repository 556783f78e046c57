"""Connected components and hop counts over edges with the bigint columns ``src`` and ``dst``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, min_by, xxhash64

from firegrid.operators.frames import union_all
from firegrid.operators.hot_keys import with_key_aggregates
from firegrid.sources.storage import materialize

EDGES_PER_CHUNK = 2_000_000
HOPS_PER_JOB = 4


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component``, identified by a member node.

    Each iteration contracts the graph: tasks find the local components of their chunk of edges, and
    only edges between those components carry over. Nodes are ranked by a new hash each time, so
    even a long chain converges in a logarithmic number of iterations (Lacki, Mirrokni and
    Wlodarczyk, "Connected Components at Scale via Local Contractions", 2018). Iteration ends once
    the edges fit in a single chunk.
    """
    label_history = []
    while True:
        edges = materialize(edges, "edges")
        rank = {
            name: xxhash64(name, lit(len(label_history)))
            for name in ("src", "dst", "root")
        }
        if is_last := edges.count() <= edges_per_chunk:
            partitioned = edges.coalesce(1)
        else:
            bidirectional = edges.selectExpr(
                "stack(2, src, dst, dst, src) AS (src, dst)"
            )
            partitioned = bidirectional.hint("rebalance", "src").sortWithinPartitions(
                "src"
            )
        ranked = partitioned.select(
            "src", "dst", rank["src"].alias("of_src"), rank["dst"].alias("of_dst")
        )
        roots = ranked.mapInArrow(
            lambda batches: _merge_chunks(batches, edges_per_chunk),
            "node long, root long",
        )
        roots = materialize(roots, "components")
        if is_last:
            break
        component_agg = {"component": min_by("root", rank["root"])}
        roots = with_key_aggregates(roots, "node", "root", component_agg)
        label_history.append(roots.select("node", "component").distinct())
        edges = roots.filter("root != component").selectExpr(
            "root AS src", "component AS dst"
        )
        edges = edges.distinct()

    labels = roots.withColumnRenamed("root", "component")
    for previous_labels in reversed(label_history):
        merged_labels = labels.selectExpr("node AS component", "component AS merged")
        labels = previous_labels.join(merged_labels, "component", "left").selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return labels


def _merge_chunks(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    chunk, num_edges = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, limit):
            chunk.append(
                np.stack([ids.to_numpy() for ids in batch.slice(start, limit).columns])
            )
            num_edges += chunk[-1].shape[1]
            if num_edges >= limit:
                yield _merge_components(np.concatenate(chunk, axis=1))
                chunk, num_edges = [], 0
    if chunk:
        yield _merge_components(np.concatenate(chunk, axis=1))


def _merge_components(edges: np.ndarray) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node in its component, using vectorised union-find."""
    nodes, first_idx, inverse = np.unique(
        edges[:2].ravel(), return_index=True, return_inverse=True
    )
    rank_order = np.argsort(edges[2:].ravel()[first_idx], kind="stable")
    nodes, (src, dst) = nodes[rank_order], np.argsort(rank_order)[inverse].reshape(
        2, -1
    )
    root = np.arange(len(nodes))
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
    return pa.record_batch([nodes, nodes[root]], ["node", "root"])


def hops_from_seeds(edges: DataFrame, seeds: DataFrame, max_hops: int) -> DataFrame:
    """Return ``node``, ``hops`` and ``seed`` for nodes within ``max_hops`` of any seed.

    Runs a multi-source breadth-first search. ``seeds`` has the columns ``node`` and ``seed``, and
    ``edges`` must contain both directions. Each node gets its minimum hop count, with ties broken
    by the lowest seed. A neighbour of the frontier is at most one level behind it, so each job
    only needs the last two levels.
    """
    visited, depth = [], 0
    recent_levels = seeds.select("node", lit(0).alias("hops"), "seed")
    while depth < max_hops:
        target_depth = min(depth + HOPS_PER_JOB, max_hops)
        for hop in range(depth, target_depth):
            recent_levels = _expand_frontier(recent_levels, edges, hop)
        recent_levels = materialize(recent_levels, "hops")
        depth = target_depth
        if recent_levels.filter(col("hops") == depth).isEmpty():
            break
        visited.append(recent_levels.filter(col("hops") < depth - 1))
        recent_levels = recent_levels.filter(col("hops") >= depth - 1)
    return union_all([*visited, recent_levels])


def _expand_frontier(recent_levels: DataFrame, edges: DataFrame, hop: int) -> DataFrame:
    """Add the next BFS level, referencing the input once so the query plan grows linearly."""
    return (
        recent_levels.withColumn(
            "step", expr(f"explode(if(hops = {hop}, array(0, 1), array(0)))")
        )
        .join(edges, expr("step = 1 AND node = src"), "left")
        .filter("step = 0 OR dst IS NOT NULL")
        .groupBy(coalesce("dst", "node").alias("node"))
        .agg(
            expr("min(hops + step) AS hops"),
            expr("coalesce(min(seed) FILTER (WHERE step = 0), min(seed)) AS seed"),
        )
    )
