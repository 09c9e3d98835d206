"""NumPy helpers for ragged arrays, stored as flat values and offsets.

``offsets`` always has n + 1 elements for n sequences: sequence i is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)
# Hash size in bits -> (initial multiplier, shift per doubling pass, multiplier per doubling pass).
_ROLLING_HASH_PARAMS = {
    64: (GOLDEN_RATIO_64, 29, _FIRST),
    32: (np.uint32(0x9E3779B9), 15, np.uint32(0x85EBCA6B)),
}


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = (values ^ (values >> 30)) * _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))


def rolling_hashes(values: np.ndarray, width: int, bits: int = 64) -> np.ndarray:
    """Compute a 32- or 64-bit hash of each sliding window of ``width`` values, in about log2(width) passes."""
    initial_multiplier, shift, multiplier = _ROLLING_HASH_PARAMS[bits]
    hashes = values.astype(initial_multiplier.dtype)
    current_width = 1
    hashes *= initial_multiplier
    while current_width < width:
        step = min(current_width, width - current_width)
        left = hashes[:-step] >> shift
        left ^= hashes[:-step]
        left *= multiplier
        left += hashes[step:]
        hashes, current_width = left, current_width + step
    return hashes


def hash_shingles(
    values: np.ndarray, offsets: np.ndarray, width: int, bits: int = 64
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sequence's shingle hashes and their offsets. Short sequences are zero-padded to one shingle."""
    lengths = np.diff(offsets)
    padding = np.maximum(width - lengths, 0)
    if padding.any():
        values = np.insert(values, np.repeat(offsets[1:], padding), 0)
        offsets = lengths_to_offsets(lengths + padding)
    hashes = rolling_hashes(values, width, bits)
    within_sequence = np.ones(len(hashes), bool)
    within_sequence[offsets[1:-1, None] - np.arange(1, width)] = False
    return hashes[within_sequence], offsets - np.arange(len(offsets)) * (width - 1)


def count_distinct(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count occurrences of each distinct hash per sequence, for up to 65,536 sequences.

    Returns parallel arrays of (sequence index, hash truncated to 48 bits, count).
    """
    packed = parent_indices(np.diff(offsets)).astype(np.uint64) << 48 | hashes >> 16
    packed.sort()
    run_offsets = find_run_offsets(packed)
    distinct = packed[run_offsets[:-1]]
    return (
        (distinct >> 48).astype(np.int64),
        distinct & (2**48 - 1),
        np.diff(run_offsets),
    )
