"""Pack examples into training sequences using vector bin packing.

Each sequence has limits on tokens, segments and loss tokens. It is filled using the dot-product
heuristic: among the pieces that still fit, pick the one whose demand vector has the largest dot
product with the remaining capacity (Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for Vector Bin
Packing", 2011).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    expr,
    lit,
    rpad,
    struct,
    transform,
    xxhash64,
)

from firegrid.llm import texts
from firegrid.llm.rows import row_number
from firegrid.llm.tokenizer import CHUNK_BYTES, Tokenizer
from firegrid.operators.hot_keys import lookup_join
from firegrid.sources.storage import materialize

POOL_PIECES = 4096


@dataclass(frozen=True)
class Limits:
    """Capacity limits for a single training sequence."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


def chunk_examples(
    examples: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    limits: Limits = Limits(),
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
) -> DataFrame:
    """Tokenize each example, splitting it into pieces only if it exceeds a limit on its own.

    An example consists of its prompt tokens (excluded from the loss), then its text tokens and
    ``eos_id``. Each piece has the id, ``start`` (its token offset in the example), ``length``,
    ``loss_tokens`` (the number of trailing tokens included in the loss), ``doc_tokens`` and ``ids``
    (token ids as little-endian uint32).

    A null text or prompt is treated as empty. Duplicate rows and null ids are processed normally,
    and empty input produces empty output.
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in texts.rebatch_by_size(batches, "prompt", "text", size=CHUNK_BYTES):
            prompts, targets = tokenizer.encode(batch["prompt"]), tokenizer.encode(
                batch["text"]
            )
            parts = texts.binary_slices(*prompts), texts.binary_slices(*targets)
            token_bytes = pc.binary_join_element_wise(
                *parts, eos_id.to_bytes(4, "little"), b""
            )
            data, offsets = texts.flatten_bytes(token_bytes)
            n_tokens = np.diff(offsets) // 4
            pieces = [
                (row, *piece)
                for row, sizes in enumerate(
                    zip(np.diff(prompts[1]).tolist(), n_tokens.tolist())
                )
                for piece in _chunk_ranges(*sizes, limits)
            ]
            row, start, length, loss_tokens = np.array(pieces).T
            yield pa.record_batch(
                {
                    "id": batch["id"].take(row),
                    "start": start,
                    "length": length,
                    "loss_tokens": loss_tokens,
                    "doc_tokens": n_tokens[row],
                    "ids": texts.binary_slices(
                        data, 4 * texts.counts_to_offsets(length)
                    ),
                }
            )

    rows = examples.select(
        col(id_col).cast("bigint").alias("id"),
        (texts.clean_text(prompt_col) if prompt_col else lit("")).alias("prompt"),
        texts.clean_text(text_col).alias("text"),
    )
    schema = "id long, start long, length long, loss_tokens long, doc_tokens long, ids binary"
    return rows.mapInArrow(tokenize_and_split, schema).withColumnRenamed("id", id_col)


def _chunk_ranges(
    prompt_tokens: int, total: int, limits: Limits
) -> Iterator[tuple[int, int, int]]:
    start = 0
    while start < total:
        loss_start = max(start, prompt_tokens)
        end = min(total, start + limits.tokens, loss_start + limits.loss_tokens)
        yield start, end - start, max(end - loss_start, 0)
        start = end


def pack_pieces(
    pieces: DataFrame, limits: Limits = Limits(), pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and token ``offset``, packed contiguously from 0.

    Pieces must have ``length`` and ``loss_tokens`` within the limits; other columns are passed
    through. They are hash-partitioned into pools of about ``pool_pieces``, each a uniform sample
    that one task packs independently. Ties are broken by the hash, so the placement of distinct
    pieces does not depend on the input partitioning. Duplicate pieces are all kept. Sequence ids
    are unique but not consecutive.
    """
    rows = pieces.select(
        row_number(), xxhash64("*").alias("hash"), struct("*").alias("piece")
    )
    rows = materialize(rows, "pieces")
    n_pools = max(1, -(-rows.count() // pool_pieces))
    duplicates = materialize(
        rows.groupBy("hash").count().filter("count > 1"), "repeated-pieces"
    )
    rows = lookup_join(rows, duplicates, ["hash"], "row_no", "left").selectExpr(
        "piece",
        "hash",
        "piece.length",
        "piece.loss_tokens",
        f"pmod(xxhash64(hash, if(count > 1, row_no, 0)), {n_pools}) AS pool",
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("hash")
        lengths = pool["length"].to_numpy()
        demands = np.stack(
            [lengths, np.ones_like(lengths), pool["loss_tokens"].to_numpy()]
        )
        bin_index, offset = place(demands, np.array(astuple(limits)))
        sequence_id = bin_index * n_pools + pool["pool"][0].as_py()
        return pa.table(
            {"piece": pool["piece"], "sequence_id": sequence_id, "offset": offset}
        )

    schema = rows.selectExpr("piece", "hash AS sequence_id", "hash AS offset").schema
    packed = rows.groupBy("pool").applyInArrow(pack_pool, schema)
    passthrough_cols = [
        name for name in pieces.columns if name not in ("sequence_id", "offset")
    ]
    return packed.select(
        *(packed.piece[name].alias(name) for name in passthrough_cols),
        "sequence_id",
        "offset",
    )


def place(demands: np.ndarray, capacity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack the columns of ``demands``, returning their bins and first-resource offsets."""
    if not (demands <= capacity[:, None]).all():
        raise ValueError("a piece has no size or exceeds the limits on its own")
    normalized = demands / capacity[:, None]
    bins, offsets = np.full((2, demands.shape[1]), -1)
    bin_index = 0
    while len(candidates := np.flatnonzero(bins < 0)):
        remaining = capacity
        while len(candidates):
            best = candidates[
                (remaining / capacity @ normalized.take(candidates, axis=1)).argmax()
            ]
            bins[best], offsets[best] = bin_index, capacity[0] - remaining[0]
            remaining = remaining - demands[:, best]
            fits = (demands.take(candidates, axis=1) <= remaining[:, None]).all(axis=0)
            candidates = candidates[fits & (candidates != best)]
        bin_index += 1
    return bins, offsets


def assemble_sequences(
    packed: DataFrame, limits: Limits = Limits(), pad_id: int = 0
) -> DataFrame:
    """Build one row per sequence with ``sequence_id``, padded token ``ids`` and ``segments``.

    Each segment's ``offset``, ``length`` and ``loss_tokens`` let a trainer build the attention and
    loss masks.
    """
    pieces_expr = (
        "sort_array(collect_list(struct(offset, length, loss_tokens, ids))) AS pieces"
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(expr(pieces_expr))
        .select(
            "sequence_id",
            rpad(ids, 4 * limits.tokens, lit(pad_id.to_bytes(4, "little"))).alias(
                "ids"
            ),
            transform("pieces", lambda piece: piece.dropFields("ids")).alias(
                "segments"
            ),
        )
    )
