"""Split batches of texts into words: runs of digits, letters and non-ASCII characters, with A-Z lowercased."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa

from darlake.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    uint64_windows,
    mix64,
    concat_ranges,
)

_SPACE, _NEWLINE = b" \n"
_NORMALIZATION_TABLE = bytes(
    (
        byte
        if byte > 127
        else (
            ord(chr(byte).lower())
            if chr(byte) in string.ascii_letters + string.digits
            else _SPACE
        )
    )
    for byte in range(256)
)
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class WordBuffer:
    """Normalized texts in one buffer, ``data``, with a single space around each word and a newline between texts.

    Identical word sequences therefore have identical bytes. Word i starts at byte ``starts[i]``, and text t
    contains the words from ``bounds[t]`` up to but excluding ``bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        normalized = (
            (text or b"").translate(_NORMALIZATION_TABLE)
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        joined = np.frombuffer(b" \n ".join([b"", *normalized, b""]), np.uint8)
        non_space = joined != _SPACE
        self.data = joined[1:][non_space[1:] | non_space[:-1]]
        self._in_word = self.data > _SPACE
        self.starts = np.flatnonzero(self._in_word[1:] > self._in_word[:-1]) + 1
        self.bounds = np.searchsorted(
            self.starts, np.flatnonzero(self.data == _NEWLINE)
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each word in bytes."""
        return np.flatnonzero(self._in_word[1:] < self._in_word[:-1]) + 1 - self.starts

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed by summing the hashes of its 8-byte chunks."""
        chunk_counts = (self.lengths + 7) >> 3
        offsets = concat_ranges(0, chunk_counts) << 3
        masks = _LOW_BYTE_MASKS[
            np.minimum(np.repeat(self.lengths, chunk_counts) - offsets, 8)
        ]
        chunks = (
            uint64_windows(self.data)[np.repeat(self.starts, chunk_counts) + offsets]
            & masks
        )
        return np.add.reduceat(
            mix64(chunks + offsets.astype(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_offsets(chunk_counts)[:-1],
        )
