"""Wu-Manber (1994) multi-pattern search, vectorized across many cursors."""

from collections.abc import Iterator

import numpy as np

from darlake.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    uint64_windows,
    mix64,
    concat_ranges,
    slice_by_size,
)

# The shortest pattern limits the maximum shift, so patterns are bucketed by length into separate tables.
_SUFFIX_LENGTHS = np.array([1, 3, 6, 12, 24, 48])
_BYTES_PER_CURSOR = 512


class PatternSet:
    """A search index of the byte patterns ``data[start:end]``, which must be non-empty."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        self._data = data
        self._starts = starts
        self.lengths = ends - starts
        suffix_lengths = _SUFFIX_LENGTHS[
            np.searchsorted(_SUFFIX_LENGTHS, self.lengths, "right") - 1
        ]
        blocks = uint64_windows(data)
        self._tables = [
            _MatchTables(blocks, ends, np.flatnonzero(suffix_lengths == n), int(n))
            for n in np.unique(suffix_lengths)
        ]

    def search(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches, including overlapping ones, in size-limited batches of (start offsets, pattern IDs)."""
        blocks = uint64_windows(text)
        for tables in self._tables:
            for ends, pattern_ids in tables.candidates(blocks, len(text)):
                in_bounds = self.lengths[pattern_ids] <= ends
                ends = ends[in_bounds]
                pattern_ids = pattern_ids[in_bounds]
                for batch in slice_by_size(self.lengths[pattern_ids], 1 << 20):
                    yield self._confirm(text, ends[batch], pattern_ids[batch])

    def _confirm(
        self, text: np.ndarray, ends: np.ndarray, pattern_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = self.lengths[pattern_ids]
        is_equal = (
            text[concat_ranges(ends - lengths, lengths)]
            == self._data[concat_ranges(self._starts[pattern_ids], lengths)]
        )
        is_match = np.logical_and.reduceat(is_equal, lengths_to_offsets(lengths)[:-1])
        return (ends - lengths)[is_match], pattern_ids[is_match]


class _MatchTables:
    """The shift table and suffix hash buckets built from the last ``suffix_length`` bytes of the given patterns."""

    def __init__(
        self,
        blocks: np.ndarray,
        all_ends: np.ndarray,
        pattern_ids: np.ndarray,
        suffix_length: int,
    ) -> None:
        self._span = suffix_length
        self._block = min(8, (suffix_length + 1) // 2)
        max_shift = suffix_length - self._block + 1
        ends = all_ends[pattern_ids]
        self._bits = min(26, max(12, (8 * len(pattern_ids) * max_shift).bit_length()))
        self._shifts = np.full(1 << self._bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(blocks, ends - shift)] = shift
        hashes = self._suffix_hashes(blocks, ends)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._patterns = pattern_ids[order]

    def candidates(
        self, blocks: np.ndarray, text_length: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield size-limited batches of (end offsets, pattern IDs) that still need byte-by-byte verification."""
        ends = self._stops(blocks, text_length)
        hashes = self._suffix_hashes(blocks, ends)
        bucket_starts = np.searchsorted(self._hashes, hashes)
        counts = np.searchsorted(self._hashes, hashes, "right") - bucket_starts
        for batch in slice_by_size(counts, 1 << 18):
            yield np.repeat(ends[batch], counts[batch]), self._patterns[
                concat_ranges(bucket_starts[batch], counts[batch])
            ]

    def _stops(self, blocks: np.ndarray, text_length: int) -> np.ndarray:
        """Return the positions with a shift of zero. Each cursor scans its own segment of the text."""
        cursors = np.arange(self._span, text_length + 1, _BYTES_PER_CURSOR)
        limits = np.minimum(cursors + _BYTES_PER_CURSOR, text_length + 1)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(blocks, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_ends)

    def _last_block(self, blocks: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return blocks[ends - self._block] & np.uint64(2 ** (8 * self._block) - 1)

    def _slots(self, blocks: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (
            self._last_block(blocks, ends) * GOLDEN_RATIO_64 >> (64 - self._bits)
        ).view(np.int64)

    def _suffix_hashes(self, blocks: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(0, self._span - self._block + 1, self._block):
            hashes = mix64(hashes + self._last_block(blocks, ends - offset))
        return hashes
