"""Write token sequences to binary shards, pre-shuffled into training order.

The documents' token ids are concatenated into one stream and split into fixed-length sequences. A
keyed permutation assigns each sequence a *slot*, its position in training order, and each shard
stores a range of slots at a fixed stride. A trainer reads the shards sequentially and needs only a
slot number to resume.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from hashlib import shake_128
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    explode,
    expr,
    format_string,
    lit,
    spark_partition_id,
)

from firegrid.llm import texts
from firegrid.llm.task_files import (
    STAGED_FILE_SCHEMA,
    draft_file,
    new_output_folder,
    open_seekable_file,
    commit_staged_files,
)
from firegrid.llm.tokenizer import CHUNK_BYTES, Tokenizer
from firegrid.operators.frames import compute_once
from firegrid.operators.hot_keys import lookup_join
from firegrid.operators.running import running_sum, with_running_aggregates
from firegrid.sources import storage

MANIFEST = "manifest.json"
DOCUMENT_INDEX = "documents"
ROUNDS = 8
_SLOTS_PER_READ = 512
# Fits the offsets of millions of input splits. Above this, the token ids need a second shuffle.
_OFFSET_BROADCAST_BYTES = 256 * 1024 * 1024


@dataclass(frozen=True)
class Permutation:
    """A keyed permutation of ``range(size)`` that needs no lookup table.

    A Feistel network permutes a domain rounded up to a power of four, and cycle walking brings
    results back into range (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
    """

    key: str
    size: int

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the permutation to each index."""
        return self._walk(indices, self._round_keys())

    def backward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation to each index."""
        return self._walk(indices, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(shake_128(self.key.encode()).digest(8 * ROUNDS), "<u8")

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = 2**half_bits - 1
        indices = indices.astype(np.uint64)
        if (indices >= self.size).any():
            raise ValueError(f"the numbers must lie from 0 to {self.size - 1}")
        pending = np.arange(len(indices))
        while len(pending):
            left = indices[pending] >> half_bits
            right = indices[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (texts.splitmix64(right ^ round_key) & mask)
            indices[pending] = right << half_bits | left
            pending = pending[indices[pending] >= self.size]
        return indices.astype(np.int64)


@dataclass(frozen=True)
class Manifest:
    """Metadata a reader needs to locate a slot. ``end_id`` also pads the stream's last sequence."""

    key: str
    tokens: int
    sequence_tokens: int
    shard_sequences: int
    dtype: str
    end_id: int

    @property
    def sequences(self) -> int:
        """The number of sequences, which equals the number of slots."""
        return -(-self.tokens // self.sequence_tokens)

    @property
    def shards(self) -> int:
        """The number of shard files."""
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_tokens * np.dtype(self.dtype).itemsize

    @property
    def order(self) -> Permutation:
        """The permutation that maps sequence numbers in the stream to slots."""
        return Permutation(self.key, self.sequences)

    def slots(self, shard: int) -> range:
        """Return the range of slots stored in a shard."""
        return range(self.sequences)[shard * self.shard_sequences :][
            : self.shard_sequences
        ]


def shard_name(shard: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard:07d}.bin"


def file_order(scan: DataFrame) -> Column:
    """Return a ``part`` sort key that keeps a file scan in stored order, however it is split."""
    metadata = scan.metadataColumn("_metadata")
    return format_string("%s %020d", metadata.file_path, metadata.file_block_start)


def write_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    end_id: int,
    key: str,
    sequence_tokens: int = 2048,
    shard_sequences: int = 8192,
    num_batches: int = 3,
    part: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Manifest:
    """Write the shards, a document index and finally the manifest to an empty folder.

    Documents are ordered by the string value of ``part``, then by their order in ``docs``, and each
    is followed by ``end_id``. The index maps each document id to its ``first_token`` and
    ``n_tokens`` in the stream. Token ids are shuffled once, in up to ``num_batches`` batches of
    shards, so only one batch's shuffle files are on disk at a time.

    Null text is treated as empty. Duplicate rows and null ids are written like any other row. Empty
    input produces a manifest with no shards.
    """
    spark = docs.sparkSession
    uri = new_output_folder(spark, folder)
    dtype = "<u2" if max(tokenizer.vocabulary_size - 1, end_id) < 2**16 else "<u4"
    input_df = docs.select(
        col(id_col).cast("bigint").alias("id"),
        concat_ws("", lit("") if part is None else part).alias("part"),
        spark_partition_id().alias("task"),
        texts.clean_text(text_col).alias("text"),
    )
    with storage.short_lived_scratch(), storage.frugal(spark):
        stream, total_tokens = _assign_token_offsets(
            _tokenize_documents(input_df, tokenizer, end_id, dtype)
        )
        manifest = Manifest(
            key, total_tokens, sequence_tokens, shard_sequences, dtype, end_id
        )
        index = stream.select(col("id").alias(id_col), "first_token", "n_tokens")
        index.write.parquet(f"{folder}/{DOCUMENT_INDEX}")
        for batch in batched(
            range(manifest.shards), max(1, -(-manifest.shards // num_batches))
        ):
            _write_shard_batch(
                _split_at_sequence_boundaries(stream, manifest),
                uri,
                manifest,
                batch[0],
                batch[-1],
            )
    staged_manifest = storage.UniquePath(spark, folder, "_manifest-")
    staged_manifest.write_text(json.dumps(asdict(manifest)))
    staged_manifest.publish(f"{folder}/{MANIFEST}")
    return manifest


def _tokenize_documents(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, dtype: str
) -> DataFrame:
    """Tokenize each document into ``ids`` and record its position within its block.

    A ``block`` is the rows of one ``part`` in one task, and ``before`` is the token offset in it.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_by_part, tokens_by_part = {}, Counter()
        for chunk in texts.rebatch_by_size(batches, "text", size=CHUNK_BYTES):
            ids, offsets = tokenizer.encode(chunk["text"])
            ids = np.insert(ids.astype(dtype), offsets[1:], end_id)
            n_tokens = np.diff(offsets) + 1
            block_ids = []
            offsets_in_block = []
            first_block_id = chunk["task"][0].as_py() << 32
            for part, count in zip(chunk["part"].to_pylist(), n_tokens.tolist()):
                block_ids.append(
                    block_by_part.setdefault(part, first_block_id + len(block_by_part))
                )
                offsets_in_block.append(tokens_by_part[part])
                tokens_by_part[part] += count
            yield pa.record_batch(
                {name: chunk[name] for name in ("id", "part")}
                | {"block": block_ids, "before": offsets_in_block, "n_tokens": n_tokens}
                | {"ids": texts.binary_slices(ids, texts.counts_to_offsets(n_tokens))}
            )

    schema = "id bigint, part string, block bigint, before bigint, n_tokens bigint, ids binary"
    return storage.materialize(
        docs.mapInArrow(encode_partition, schema), "token-ids", compression="zstd"
    )


def _assign_token_offsets(encoded: DataFrame) -> tuple[DataFrame, int]:
    """Return the documents with their global offset ``first_token``, and the total token count."""
    block_cols = ["part", "block"]
    sizes = encoded.groupBy(*block_cols).agg(F.sum("n_tokens").alias("size"))
    ends = with_running_aggregates(
        sizes, [], block_cols, {"end": running_sum(col("size"))}
    )
    ends = storage.materialize(ends, "token-blocks")
    starts = ends.selectExpr("block", "end - size AS start")
    stream = lookup_join(
        encoded, starts, ["block"], "before", "inner", _OFFSET_BROADCAST_BYTES
    )
    stream = stream.withColumn("first_token", expr("start + before"))
    return stream, ends.agg(F.max("end")).first()[0] or 0


def _split_at_sequence_boundaries(stream: DataFrame, manifest: Manifest) -> DataFrame:
    """Split documents into per-sequence fragments: ``shard``, ``slot``, ``offset`` and ``ids``."""
    seq_len = manifest.sequence_tokens
    itemsize = np.dtype(manifest.dtype).itemsize

    @arrow_udf("bigint")
    def to_slot(sequence_no: pa.Array) -> pa.Array:
        return pa.array(manifest.order.forward(sequence_no.to_numpy()))

    seq_range = f"sequence(first_token DIV {seq_len}, (first_token + n_tokens - 1) DIV {seq_len})"
    df = (
        stream.withColumn("sequence_no", explode(expr(seq_range)))
        .withColumn(
            "skipped", expr(f"greatest(sequence_no * {seq_len} - first_token, 0)")
        )
        .withColumn("offset", expr(f"(first_token + skipped) % {seq_len}"))
    )
    # Slice first: rows are buffered while the UDF runs and should not each hold a whole document.
    fragment = expr(
        f"substr(ids, skipped * {itemsize} + 1, ({seq_len} - offset) * {itemsize})"
    )
    df = compute_once(compute_once(df, "ids", fragment), "slot", to_slot("sequence_no"))
    shard_expr = f"int(slot DIV {manifest.shard_sequences}) AS shard"
    return df.selectExpr(shard_expr, "slot", "offset", "ids")


def _write_shard_batch(
    fragments: DataFrame, uri: str, manifest: Manifest, first: int, last: int
) -> None:
    """Write shards ``first`` through ``last`` inclusive, with one task per shard."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = manifest.shard_sequences, manifest.sequence_tokens
        sequences = np.full(shape, manifest.end_id, manifest.dtype)
        for batch in batches:
            shard = batch["shard"][0].as_py()
            rows = batch["slot"].to_numpy() % manifest.shard_sequences
            for row, offset, ids in zip(rows, batch["offset"].to_numpy(), batch["ids"]):
                ids = np.frombuffer(ids.as_buffer(), manifest.dtype)
                sequences[row, offset : offset + len(ids)] = ids
        with draft_file(uri) as (file, staged_name):
            file.write(sequences[: len(manifest.slots(shard))].ravel())
        yield pa.record_batch({"draft": [staged_name], "name": [shard_name(shard)]})

    batch_df = fragments.filter(col("shard").between(first, last))
    partitioned_df = batch_df.repartitionById(last - first + 1, col("shard") - first)
    commit_staged_files(
        partitioned_df.mapInArrow(write_partition, STAGED_FILE_SCHEMA), uri
    )


def read_manifest(folder_uri: str) -> Manifest:
    """Read the manifest of a completed shard folder."""
    with open_seekable_file(f"{folder_uri}/{MANIFEST}") as file:
        return Manifest(**json.loads(file.read()))


def stream_sequences(
    folder_uri: str, first_slot: int = 0
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(slot, ids)`` in training order, starting at ``first_slot``, without using Spark."""
    manifest = read_manifest(folder_uri)
    for shard in range(first_slot // manifest.shard_sequences, manifest.shards):
        for slots, ids in _read_shard(folder_uri, manifest, shard, first_slot):
            yield from zip(slots.tolist(), ids.reshape(len(slots), -1))


def read_shards(spark: SparkSession, folder: str, first_slot: int = 0) -> DataFrame:
    """Read the sequences starting at ``first_slot``, with one task per shard.

    Each row has ``slot``, ``sequence_no`` (position in the stream), ``shard``, ``byte_offset``
    (within the shard), ``n_tokens`` (excluding padding) and ``ids`` as stored.
    """
    uri = storage.qualify_path(spark, folder)
    manifest = read_manifest(uri)
    seq_len = manifest.sequence_tokens

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for slots, ids in _read_shard(uri, manifest, shard, first_slot):
                sequence_no = manifest.order.backward(slots)
                yield pa.record_batch(
                    {
                        "slot": slots,
                        "sequence_no": sequence_no,
                        "shard": np.full(len(slots), shard),
                        "byte_offset": slots
                        % manifest.shard_sequences
                        * manifest.stride,
                        "n_tokens": np.minimum(
                            seq_len, manifest.tokens - sequence_no * seq_len
                        ),
                        "ids": texts.binary_slices(
                            ids, np.arange(len(slots) + 1) * seq_len
                        ),
                    }
                )

    first_shard = min(first_slot // manifest.shard_sequences, manifest.shards)
    shards = spark.range(
        first_shard, manifest.shards, 1, max(1, manifest.shards - first_shard)
    )
    schema = "slot long, sequence_no long, shard long, byte_offset long, n_tokens long, ids binary"
    return shards.mapInArrow(read_partition, schema)


def _read_shard(
    folder_uri: str, manifest: Manifest, shard: int, first_slot: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    shard_slots = manifest.slots(shard)
    with open_seekable_file(f"{folder_uri}/{shard_name(shard)}") as file:
        if file.size() != len(shard_slots) * manifest.stride:
            raise OSError(
                f"{shard_name(shard)} has not the size that the manifest gives"
            )
        for start in range(
            max(shard_slots.start, first_slot), shard_slots.stop, _SLOTS_PER_READ
        ):
            slots = np.arange(start, min(start + _SLOTS_PER_READ, shard_slots.stop))
            data = file.read_at(
                len(slots) * manifest.stride,
                (start - shard_slots.start) * manifest.stride,
            )
            yield slots, np.frombuffer(data, manifest.dtype)
