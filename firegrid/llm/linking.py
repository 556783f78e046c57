"""Shared similarity join stages: exact deduplication, candidate verification and clustering.

Exact duplicates are collapsed into one *node*. A search generates candidate groups of nodes, which
are partitioned into *packs* of bounded size. Two packs get a single exact comparison if any group
overlaps both. Each comparison returns link counts and a spanning forest, so no stage has to
enumerate all the pairs in a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    struct,
    xxhash64,
)

from firegrid.llm.buckets import first_connected_rows, rebatch_by_key
from firegrid.llm.rows import row_key, row_number
from firegrid.operators.graphs import connected_components
from firegrid.operators.hot_keys import (
    broadcast_if_small,
    with_key_aggregates,
    with_key_values,
)
from firegrid.sources.storage import materialize

PACK_ROWS = 1024
PACK_BYTES = 4 * 1024 * 1024
TYPICAL_ROWS = 16

_ITEM_METADATA_SCHEMA = (
    "row_no bigint, id bigint, row_key struct<id: bigint, value: bigint>, "
    "digest binary, n_bytes bigint, sketch array<bigint>, codes array<int>"
)
_PACK_SCHEMA = (
    "pack bigint, unit binary, clique boolean, nodes array<bigint>, copies array<bigint>, "
    "payload binary, groups array<bigint>"
)


class Pack(NamedTuple):
    """Indices and encoded payload for a subset of the values passed to ``SimilarityMeasure.pack``.

    All members of packs with the same ``clique`` id are known to be linked to each other.
    """

    members: np.ndarray
    payload: bytes
    clique: bytes | None = None


class SimilarityMeasure(Protocol):
    """Interface for a similarity measure with a match threshold."""

    def describe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``value`` with ``digest``, ``n_bytes``, ``sketch`` and the search's ``codes``.

        Rows with the same digest are exact duplicates. A row with a null digest matches nothing.
        """

    def pack(self, values: pa.Array, sample: pa.Array) -> list[Pack]:
        """Encode the values into one or more packs.

        Values within half the distance threshold of the centre of ``sample`` form a clique.
        """

    def linked(self, left: bytes, right: bytes) -> np.ndarray:
        """Return a boolean matrix of the pairs across two packs that meet the threshold."""


def link_items(
    items: DataFrame,
    measure: SimilarityMeasure,
    search: Callable[[DataFrame], DataFrame],
    pack_rows: int = PACK_ROWS,
) -> DataFrame:
    """Compute the link count and connected component of each row of ``items`` (``id``, ``value``).

    ``search`` generates candidate groups from the materialized ``node``, ``sketch`` and ``codes``
    of the distinct values. The result has ``id``, ``row_key``, ``n_links`` (the number of other
    rows linked directly), ``class_id`` (the smallest id in the component) and ``kept`` (true for
    one row per component, which has that smallest id).
    """
    metadata = items.select(
        row_number(), col("id").cast("bigint"), row_key("id", "value"), "value"
    )
    metadata = materialize(
        metadata.mapInArrow(measure.describe, _ITEM_METADATA_SCHEMA), "sketches"
    )
    rows = _group_exact_duplicates(metadata.drop("sketch", "codes"))
    duplicates = broadcast_if_small(rows.filter("row_no != node").select("row_no"))
    nodes = metadata.filter("digest IS NOT NULL").join(
        duplicates, "row_no", "left_anti"
    )
    groups = search(
        materialize(nodes.selectExpr("row_no AS node", "sketch", "codes"), "nodes")
    )
    packs = _build_packs(
        _assign_packs(groups, rows.filter("row_no = node"), pack_rows), items, measure
    )
    links = _compare(_find_pack_pairs(packs), measure).unionByName(_clique_links(packs))
    return _assign_components(rows, materialize(links, "links"))


def _group_exact_duplicates(metadata: DataFrame) -> DataFrame:
    """Add ``node`` (the lowest row number) and ``copies`` (the row count) for each row's digest."""
    aggs = {"node": F.min("row_no"), "copies": count("*")}
    rows = with_key_aggregates(metadata, "digest", "row_no", aggs, "copies > 1", "left")
    rows = rows.withColumn("node", coalesce("node", "row_no")).fillna(1, ["copies"])
    return materialize(rows.drop("digest"), "copies")


def _assign_packs(groups: DataFrame, nodes: DataFrame, pack_rows: int) -> DataFrame:
    """Assign each candidate a ``pack``, co-locating similar nodes, and materialize the result.

    A node's ``home`` is its largest group, and its ``family`` is the largest group of any member of
    that home. A small sample of each family is replicated to all its packs so they share a centre.
    """
    node_groups = groups.groupBy("node").agg(
        F.max(struct("size", "group")).alias("largest"),
        collect_set("group").alias("groups"),
    )
    node_groups = materialize(
        node_groups.join(nodes, "node").selectExpr("*", "largest.group AS home"),
        "homes",
    )
    family_lookup = node_groups.withColumn("home", explode("groups")).groupBy("home")
    family_lookup = family_lookup.agg(expr("max(largest).group AS family"))
    candidates = with_key_values(node_groups, "home", "node", family_lookup)
    n_packs = ceil(greatest(count("*") / pack_rows, F.sum("n_bytes") / PACK_BYTES))
    sample_expr = f"packs > 1 AND pmod(hash(node), rows) < least({TYPICAL_ROWS}, rows DIV packs DIV 2)"
    assignments = (
        with_key_aggregates(
            candidates, "family", "node", {"rows": count("*"), "packs": n_packs}
        )
        .withColumns(
            {
                "own": expr("pmod(xxhash64(node), packs)"),
                "is_typical": expr(sample_expr),
            }
        )
        .withColumn(
            "part", expr("explode(if(is_typical, sequence(0, packs - 1), array(own)))")
        )
        .withColumns(
            {"pack": xxhash64("family", "part"), "is_member": expr("part = own")}
        )
        .select(
            "row_key", "node", "copies", "groups", "pack", "is_member", "is_typical"
        )
    )
    return materialize(assignments, "candidates")


def _build_packs(
    assignments: DataFrame, items: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Join the candidates to their values, then encode and materialize one row per pack.

    ``groups`` lists the candidate groups that overlap the pack. ``unit`` is its clique id, or its
    pack id if it has no clique. Most packs have only two or three members, so they are sent to
    Python in batches.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "pack"):
            if packs := list(_encode_packs(batch, measure)):
                yield pa.RecordBatch.from_pylist(packs)

    values = items.select(row_key("id", "value"), "value")
    values = values.join(broadcast_if_small(assignments), "row_key")
    candidates = values.drop("row_key").dropDuplicates(["node", "pack"])
    candidates = candidates.repartition("pack").sortWithinPartitions("pack", "node")
    return materialize(candidates.mapInArrow(encode_batches, _PACK_SCHEMA), "packs")


def _encode_packs(sent: pa.RecordBatch, measure: SimilarityMeasure) -> Iterator[dict]:
    """Yield encoded pack records. ``sent`` must hold complete packs, sorted by pack and node."""
    pack_ids, nodes, copies, groups, is_member, is_sampled = (
        sent[name].to_numpy(zero_copy_only=False)
        for name in ("pack", "node", "copies", "groups", "is_member", "is_typical")
    )
    _, starts = np.unique(pack_ids, return_index=True)
    for start, end in pairwise([*starts, len(pack_ids)]):
        rows = np.arange(start, end)
        members = rows[is_member[rows]]
        sample = rows[is_sampled[rows]]
        if not len(members):
            continue
        values = sent["value"].take(members)
        packs = measure.pack(
            values, sent["value"].take(sample) if len(sample) else values
        )
        for index, pack in enumerate(packs):
            pack_id = int(pack_ids[start]) ^ index
            member_rows = members[pack.members]
            yield {
                "pack": pack_id,
                "unit": pack.clique or str(pack_id).encode(),
                "clique": pack.clique is not None,
                "nodes": nodes[member_rows],
                "copies": copies[member_rows],
                "payload": pack.payload,
                "groups": np.unique(np.concatenate(groups[member_rows])),
            }


def _find_pack_pairs(packs: DataFrame) -> DataFrame:
    """Return the pack pairs to compare as structs ``a`` and ``b``, skipping same-clique pairs."""
    unit_groups = packs.select("unit", "clique", explode("groups").alias("group"))
    unit_groups = unit_groups.repartition("group").distinct()
    packs = packs.drop("groups")
    return (
        unit_groups.selectExpr("group", "unit AS unit_a", "clique")
        .join(unit_groups.selectExpr("group", "unit AS unit_b"), "group")
        .filter("unit_a < unit_b OR unit_a = unit_b AND NOT clique")
        .select("unit_a", "unit_b")
        .distinct()
        .join(packs.selectExpr("unit AS unit_a", "struct(*) AS a"), "unit_a")
        .join(packs.selectExpr("unit AS unit_b", "struct(*) AS b"), "unit_b")
        .select("a", "b")
    )


def _compare(tiles: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Compare each pack pair, returning each linked node's link count and component ``root``."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for a, b in zip(batch["a"], batch["b"]):
                adjacency = measure.linked(a["payload"].as_py(), b["payload"].as_py())
                nodes = a["nodes"].values.to_numpy()
                copies = a["copies"].values.to_numpy()
                row_roots, column_roots = first_connected_rows(adjacency)
                links = adjacency @ b["copies"].values.to_numpy()
                if a["pack"] == b["pack"]:
                    links -= copies * adjacency.diagonal()
                else:
                    roots = nodes.take(column_roots, mode="clip")
                    results.append(
                        [b["nodes"].values.to_numpy(), copies @ adjacency, roots]
                    )
                results.append([nodes, links, nodes[row_roots]])
            node, links, root = np.concatenate(results, axis=1)
            yield pa.record_batch({"node": node, "links": links, "root": root}).filter(
                links > 0
            )

    return tiles.mapInArrow(compare_batches, "node bigint, links bigint, root bigint")


def _clique_links(packs: DataFrame) -> DataFrame:
    members = packs.filter("clique").select(
        "unit", inline(arrays_zip("nodes", "copies")).alias("node", "copies")
    )
    aggs = {"rows": F.sum("copies"), "root": F.min("node")}
    members = with_key_aggregates(members, "unit", "node", aggs)
    return members.selectExpr("node", "rows - copies AS links", "root")


def _assign_components(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each row to its connected component and flag one representative per component.

    Most nodes have a single root, so the graph includes only roots that share a node.
    """
    aggs = {"n_linked": F.sum("links"), "hub": F.min("root")}
    links = with_key_aggregates(links, "node", "root", aggs)
    edges = (
        links.filter("root != hub").selectExpr("root AS src", "hub AS dst").distinct()
    )
    components = connected_components(edges).withColumnRenamed("node", "hub")
    per_node = with_key_values(links.filter("root = hub"), "hub", "node", components)
    per_node = per_node.groupBy("node").agg(
        F.max("n_linked").alias("n_linked"),
        F.max(coalesce("component", "hub")).alias("component"),
    )
    rows = with_key_values(rows, "node", "row_no", per_node).selectExpr(
        "row_key",
        "struct(id IS NULL AS last, id, row_no) AS own",
        "copies - 1 + coalesce(n_linked, 0) AS n_links",
        "if(n_links > 0, coalesce(component, node), NULL) AS component",
    )
    first_row_agg = {"first": F.min("own")}
    rows = with_key_aggregates(
        materialize(rows, "linked"), "component", "own", first_row_agg, how="left"
    )
    return rows.withColumn("first", coalesce("first", "own")).selectExpr(
        "own.id", "row_key", "n_links", "first.id AS class_id", "first = own AS kept"
    )
