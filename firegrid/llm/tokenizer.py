"""Wrapper around a pretrained ``tokenizers`` model for use in Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import batched, chain, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import SparkSession

from firegrid.llm.texts import binary_slices, counts_to_offsets, flatten_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Each ``encode`` call scans the entire cache, so pass this much text to amortize the cost.
CHUNK_BYTES = 4 * 1024 * 1024
MEMO_BYTES = 48 * 1024 * 1024
_MAX_CACHE_SEGMENTS = 64
# Small enough that the results of one call fit in the CPU cache.
_PIECES_PER_CALL = 64

_PRINTABLE = np.array([33 <= byte < 127 for byte in range(256)])
_LETTER = np.array([byte < 127 and chr(byte).isalpha() for byte in range(256)])
_SPACE, _NEWLINE, _MARK = (
    np.isin(np.arange(256), list(chars)) for chars in (b" ", b"\n", b".,:;!?")
)
# Lookup table of byte pairs that are safe to split: common pre-tokenizers never merge them.
_IS_SPLIT_BOUNDARY = (
    np.outer(_PRINTABLE, _SPACE | _NEWLINE) | np.outer(_LETTER, _MARK)
).ravel()
# Text fragments that are combined to check whether a tokenizer respects those boundaries.
_PROBES = ("of", "The", "é", "12", "'s", ".", ")", " ", "\n", "\u00a0")


class Tokenizer:
    """Encodes texts as token ids, exactly matching ``encode(text, add_special_tokens=False)``.

    ``path`` is a local ``tokenizers`` JSON file, either absolute or relative to ``$TOKENIZER_DIR``.
    Its content (a few megabytes) is broadcast. With ``plain_specials``, special token strings in
    the input are encoded as ordinary text.
    """

    def __init__(self, spark: SparkSession, path: str, plain_specials: bool = True):
        path = os.path.join(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path)
        with open(path, encoding="utf-8") as file:
            definition = file.read()
        encoder = _Encoder(definition, plain_specials)
        self.vocabulary_size = encoder.model.get_vocab_size()
        self._plain_specials = plain_specials
        self._in_pieces = encoder.respects_cuts()
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. ``texts`` must have no nulls."""
        encoder = self._encoder()
        return encoder.in_pieces(texts) if self._in_pieces else encoder.whole(texts)

    def token_id(self, token: str) -> int:
        """Return the id of a token, such as the end-of-document token."""
        if (token_id := self._encoder().model.token_to_id(token)) is None:
            raise ValueError(f"the vocabulary has no token {token}")
        return token_id

    def token_bytes(self) -> np.ndarray:
        """Return each token's byte length, indexed by id. Requires a byte-level vocabulary."""
        encoder = self._encoder()
        lengths = np.zeros(self.vocabulary_size, np.int32)
        for token, token_id in encoder.model.get_vocab().items():
            lengths[token_id] = len(token)
        probes = _probe_texts()
        ids, offsets = encoder.whole(probes)
        if not np.array_equal(
            counts_to_offsets(lengths[ids])[offsets], flatten_bytes(probes)[1]
        ):
            raise ValueError("the vocabulary does not keep every byte of a text")
        return lengths

    def _encoder(self) -> _Encoder:
        """Return the encoder, cached on the broadcast value so a worker reuses it across tasks."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = _Encoder(
                worker_state["definition"], self._plain_specials
            )
        return worker_state["encoder"]


class _Encoder:
    """Splits texts into roughly word-sized pieces and caches the ids of each distinct piece."""

    def __init__(self, definition: str, plain_specials: bool):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.model = tokenizers.Tokenizer.from_str(definition)
        self.model.encode_special_tokens = plain_specials
        self.model.no_truncation()
        self.model.no_padding()
        self._memo = pa.table(
            dict.fromkeys(["piece", "ids"], pa.array([], pa.binary()))
        )

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_chunks, counts = [np.empty(0, np.uint32)], []
        for batch in _batch_texts(texts):
            encoded = self.model.encode_batch_fast(batch, add_special_tokens=False)
            ids = [encoding.ids for encoding in encoded]
            id_chunks.append(np.fromiter(chain.from_iterable(ids), np.uint32))
            counts += map(len, ids)
        return np.concatenate(id_chunks), counts_to_offsets(counts)

    def in_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        if not len(data):
            return np.empty(0, np.uint32), text_offsets
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _IS_SPLIT_BOUNDARY[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[:-2] |= _SPACE[data[:-1]] & _PRINTABLE[data[1:]]
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = binary_slices(data, piece_offsets).dictionary_encode()
        ids, byte_offsets = flatten_bytes(
            self._recall(pieces.dictionary).take(pieces.indices)
        )
        return (
            ids.view(np.uint32),
            byte_offsets[np.searchsorted(piece_offsets, text_offsets)] // 4,
        )

    def respects_cuts(self) -> bool:
        probes = _probe_texts()
        return all(map(np.array_equal, self.in_pieces(probes), self.whole(probes)))

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Look up the token ids of distinct pieces, encoding and caching any misses.

        The cache grows in segments to avoid copying it. When it is full, the newer half is evicted,
        because the older half holds the more frequent pieces.
        """
        matches = pc.index_in(self._memo["piece"], value_set=pieces)
        hits = matches.drop_null().to_numpy()
        hit_ids = self._memo["ids"].filter(matches.is_valid())
        misses = np.delete(np.arange(len(pieces)), hits)
        is_word = np.asarray(pc.match_substring_regex(pieces.take(misses), "^ [!-~]"))
        word_indices = misses[is_word]
        other_indices = misses[~is_word]
        encoded = self._in_a_row(pieces.take(word_indices)), self.whole(
            pieces.take(other_indices)
        )
        new_ids = pa.concat_arrays([binary_slices(*result) for result in encoded])
        new_pieces = pieces.take(np.append(word_indices, other_indices))

        segments = [
            *self._memo.to_batches(),
            pa.record_batch({"piece": new_pieces, "ids": new_ids}),
        ]
        if len(segments) > 1 and segments[-2].nbytes < MEMO_BYTES / _MAX_CACHE_SEGMENTS:
            segments[-2:] = [pa.concat_batches(segments[-2:])]
        while sum(segment.nbytes for segment in segments) > MEMO_BYTES:
            del segments[len(segments) // 2 :]
        self._memo = pa.Table.from_batches(segments, self._memo.schema)
        ids = pa.concat_arrays([*hit_ids.chunks, new_ids])
        return ids.take(np.argsort(np.concatenate([hits, word_indices, other_indices])))

    def _in_a_row(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode like ``whole``, but faster, by joining pieces that always start at a boundary."""
        ids, token_ends, lengths, char_offset = [], [], [], 0
        for batch in _batch_texts(words):
            text = "".join(batch)
            encoding = self.model.encode(text, add_special_tokens=False)
            ids += encoding.ids
            token_ends += [char_offset + end for _, end in encoding.offsets]
            lengths += map(len, batch)
            char_offset += len(text)
        return np.array(ids, np.uint32), np.searchsorted(
            token_ends, counts_to_offsets(lengths), side="right"
        )


def _batch_texts(texts: pa.Array) -> Iterator[tuple[str, ...]]:
    return batched(
        texts.cast(pa.string()).to_numpy(zero_copy_only=False), _PIECES_PER_CALL
    )


def _probe_texts() -> pa.Array:
    return pa.array(["".join(fragments) for fragments in product(_PROBES, repeat=3)])
