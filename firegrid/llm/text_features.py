"""Language-agnostic document features that distinguish prose from menus, noise and repetition."""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from firegrid.llm import texts

_SENTENCE_MARKS = ".,;:?'\"()-"
_BYTE_CLASSES = {
    "letters": string.ascii_letters.encode() + bytes(range(128, 256)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "blanks": b" \t",
    "line_breaks": b"\n",
    "sentence_marks": _SENTENCE_MARKS.encode(),
    "symbols": bytes(
        ord(char) for char in string.punctuation if char not in _SENTENCE_MARKS
    ),
}
_IN_CLASS = np.array(
    [
        [byte in byte_class for byte_class in _BYTE_CLASSES.values()]
        for byte in range(256)
    ],
    float,
)
_WORD_FEATURES = (
    "log_words",
    "word_length",
    "short_words",
    "wide_gaps",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "tripled_words",
    "distinct_triples",
)
FEATURES = (*_WORD_FEATURES, *_BYTE_CLASSES)


def text_features(values: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text. Texts without words get all zeros."""
    data, offsets = texts.flatten_bytes(values)
    words = texts.hash_words(data, offsets)
    trigrams = texts.hash_ngrams(words.hashes, 3)
    is_wide_gap = np.diff(words.starts) - words.lengths[:-1] > 2
    features = np.zeros((len(values), len(FEATURES)))
    for row, (first, last), (start, end) in zip(
        features, pairwise(words.bounds), pairwise(offsets)
    ):
        if not (n_words := last - first):
            continue
        hashes = words.hashes[first:last]
        lengths = words.lengths[first:last]
        word_counts = _value_counts(hashes)
        is_repeat = hashes[1:] == hashes[:-1]
        row[: len(_WORD_FEATURES)] = (
            np.log1p(n_words),
            lengths.sum() / n_words,
            np.count_nonzero(lengths <= 3) / n_words,
            np.count_nonzero(is_wide_gap[first : last - 1]) / n_words,
            len(word_counts) / n_words,
            (word_counts.max() - 1) / n_words,
            np.count_nonzero(is_repeat) / n_words,
            np.count_nonzero(is_repeat[1:] & is_repeat[:-1]) / n_words,
            (
                len(_value_counts(trigrams[first : last - 2])) / (n_words - 2)
                if n_words > 2
                else 1
            ),
        )
        class_ratios = (
            np.bincount(data[start:end], minlength=256) @ _IN_CLASS / (end - start)
        )
        row[len(_WORD_FEATURES) :] = class_ratios
    return features


def _value_counts(values: np.ndarray) -> np.ndarray:
    """Count the occurrences of each distinct value."""
    values = np.sort(values)
    run_offsets = np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1], [True]])
    )
    return run_offsets[1:] - run_offsets[:-1]
