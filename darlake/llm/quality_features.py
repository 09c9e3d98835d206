"""Language-agnostic, document-level features that distinguish prose from low-quality text."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from darlake.llm.arrays import lengths_to_offsets, count_distinct, mix64, hash_shingles
from darlake.llm.batches import to_byte_buffer
from darlake.llm.words import WordBuffer

_SENTENCE_MARKS = ".,"
_CHARACTER_CLASSES = {
    "upper_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "space_share": " \t",
    "newline_share": "\n",
    "sentence_mark_share": _SENTENCE_MARKS,
    "symbol_share": "".join(
        char for char in string.punctuation if char not in _SENTENCE_MARKS
    ),
}
_SHORT_WORD_BYTES = 3

FEATURES = (
    *_CHARACTER_CLASSES,
    "non_ascii_share",
    "byte_entropy",
    "log_words",
    "mean_word_bytes",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_2gram_share",
    "repeated_5gram_share",
)


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text. An empty text yields all zeros."""
    data, offsets = to_byte_buffer(texts)
    histograms = np.array(
        [
            np.bincount(data[start:stop], minlength=256)
            for start, stop in pairwise(offsets.tolist())
        ]
    )
    byte_freqs = histograms / np.maximum(np.diff(offsets), 1)[:, None]
    features = {
        name: byte_freqs[:, list(chars.encode())].sum(axis=1)
        for name, chars in _CHARACTER_CLASSES.items()
    }
    features["non_ascii_share"] = byte_freqs[:, 128:].sum(axis=1)
    features["byte_entropy"] = -(
        byte_freqs * np.log2(np.maximum(byte_freqs, 1e-12))
    ).sum(axis=1)

    words = WordBuffer(texts)
    n_words = np.maximum(np.diff(words.bounds), 1)
    rows, _, counts = count_distinct(words.hashes, words.bounds)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, rows, counts)
    features["log_words"] = np.log1p(np.diff(words.bounds))
    features["mean_word_bytes"] = (
        np.diff(lengths_to_offsets(words.lengths)[words.bounds]) / n_words
    )
    features["short_word_share"] = (
        np.diff(lengths_to_offsets(words.lengths <= _SHORT_WORD_BYTES)[words.bounds])
        / n_words
    )
    features["distinct_word_share"] = np.bincount(rows, minlength=len(texts)) / n_words
    features["top_word_share"] = top_word_counts / n_words
    for width in (2, 5):
        ngrams, ngram_offsets = hash_shingles(words.hashes, words.bounds, width)
        distinct_counts = np.bincount(count_distinct(mix64(ngrams), ngram_offsets)[0])
        features[f"repeated_{width}gram_share"] = 1 - distinct_counts / np.diff(
            ngram_offsets
        )
    return np.column_stack([features[name] for name in FEATURES])
