"""Build per-shard suffix arrays and merge sorted suffixes across shards."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from darlake.llm.arrays import (
    uint64_windows,
    parent_indices,
    concat_ranges,
    find_run_offsets,
)

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_SHARD_BYTES = 2**_POSITION_BITS - 1
_INITIAL_DEPTH = 4
_COMPARED_BYTES = 1 << 20


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first ``depth`` bytes.

    Uses the prefix doubling algorithm of Larsson and Sadakane (2007). A suffix's rank is its group's
    position in the array, so refining one group never renumbers another, and singleton groups are
    skipped in later passes.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds at most {MAX_SHARD_BYTES} bytes.")
    symbols = np.concatenate(
        (data.astype(np.int64) + 1, np.zeros(_INITIAL_DEPTH, np.int64))
    )
    keys = np.zeros(size, np.int64)
    for offset in range(_INITIAL_DEPTH):
        keys = keys << 9 | symbols[offset : offset + size]

    suffix_array = np.empty(size, np.int64)
    # Rank 0 is the end-of-text sentinel.
    ranks = np.zeros(size + depth, np.int32)
    active_indices = suffixes = np.arange(size)
    prefix_length = _INITIAL_DEPTH
    while len(active_indices):
        keys = keys << _POSITION_BITS | suffixes
        # Keys are nearly sorted in later passes, where a merge sort is faster.
        keys.sort(kind="stable" if prefix_length > 4 * _INITIAL_DEPTH else "quicksort")
        suffix_array[active_indices] = suffixes = keys & MAX_SHARD_BYTES
        if prefix_length >= depth:
            break
        group_offsets = find_run_offsets(keys >> _POSITION_BITS)
        group_sizes = np.diff(group_offsets)
        ranks[suffixes] = group_ranks = np.repeat(
            active_indices[group_offsets[:-1]] + 1, group_sizes
        )
        is_unsorted = np.ones(len(active_indices), bool)
        is_unsorted[group_offsets[:-1][group_sizes == 1]] = False
        active_indices = active_indices[is_unsorted]
        suffixes = suffixes[is_unsorted]
        step = min(prefix_length, depth - prefix_length)
        keys = group_ranks[is_unsorted] << _POSITION_BITS | ranks[step:][suffixes]
        prefix_length += step
    return suffix_array


class PrefixComparator:
    """Compares suffixes of a text by their first ``depth`` bytes."""

    def __init__(self, data: np.ndarray, depth: int) -> None:
        self._size, self._depth = len(data), depth
        self._data = np.concatenate((data, np.zeros(depth + 1, np.uint8)))
        self._heads = uint64_windows(data)
        self._windows = sliding_window_view(self._data, depth + 1)

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the longest common prefix (LCP) length of each suffix pair by direct comparison."""
        diff_bits = self._heads[left] ^ self._heads[right]
        lengths = (np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3).astype(np.int64)
        tied = np.flatnonzero(diff_bits == 0)
        for chunk in np.array_split(
            tied, len(tied) * self._depth // _COMPARED_BYTES + 1
        ):
            mismatches = self._windows[left[chunk]] != self._windows[right[chunk]]
            mismatches[:, -1] = True
            lengths[chunk] = mismatches.argmax(axis=1)
        return np.minimum(
            lengths, np.minimum(self._size - np.maximum(left, right), self._depth)
        )

    def with_predecessors(self, suffix_array: np.ndarray) -> np.ndarray:
        """Return the LCP array: each entry's common prefix length with the previous suffix array entry.

        As in Kasai et al. (2001), suffixes are processed in text order, where dropping the first byte of
        a match leaves a match one byte shorter. When consecutive suffixes have consecutive predecessors,
        their lengths can be derived from each other, so each such chain needs only one comparison.
        """
        predecessors = np.full(self._size, self._size)
        predecessors[suffix_array[1:]] = suffix_array[:-1]
        is_chained = self._data[: self._size] == self._data[predecessors]
        is_chained[:-1] &= np.diff(predecessors) == 1
        is_chained[-1:] = False
        chain_ends = np.flatnonzero(~is_chained)
        match_ends = np.repeat(
            chain_ends + self.common(chain_ends, predecessors[chain_ends]),
            np.diff(chain_ends, prepend=-1),
        )
        return np.minimum(match_ends[suffix_array] - suffix_array, self._depth)

    def merge(
        self, suffixes: np.ndarray, groups: np.ndarray, shards: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the shards' sorted runs pairwise until each group has a single run.

        The input must be sorted by group and shard, and each run must hold distinct, sorted suffixes.
        Returns two masks: the suffixes that have a duplicate, and the subset dropped in favour of an
        equal suffix.
        """
        is_repeated = np.zeros(len(suffixes), bool)
        is_dropped = np.zeros(len(suffixes), bool)
        offsets = find_run_offsets(groups, shards)
        runs = np.repeat(
            concat_ranges(0, np.diff(find_run_offsets(groups[offsets[:-1]]))),
            np.diff(offsets),
        )
        entries = np.arange(len(suffixes))
        while runs.any():
            offsets = find_run_offsets(groups[entries])
            is_unmerged = np.repeat(runs[offsets[1:] - 1] > 0, np.diff(offsets))
            entries = entries[is_unmerged]
            runs = runs[is_unmerged]

            offsets = find_run_offsets(groups[entries], runs)
            queries = np.flatnonzero(runs & 1)
            query_runs = parent_indices(np.diff(offsets))[queries]
            positions, found = self._search(
                suffixes[entries], queries, offsets[query_runs - 1], offsets[query_runs]
            )
            is_repeated[entries[positions[found]]] = is_dropped[
                entries[queries[found]]
            ] = True

            sort_keys = 2 * np.arange(len(entries)) + 1
            sort_keys[queries] = 2 * positions
            merged = np.argsort(sort_keys, kind="stable")
            merged = merged[~is_dropped[entries[merged]]]
            entries, runs = entries[merged], runs[merged] >> 1
        return is_repeated | is_dropped, is_dropped

    def _search(
        self,
        suffixes: np.ndarray,
        queries: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized binary search of ``suffixes[low:high]``, returning insertion points and a match mask."""
        found = np.zeros(len(queries), bool)
        active = np.arange(len(queries))
        while len(active):
            middle = (low[active] + high[active]) >> 1
            targets = suffixes[queries[active]]
            pivots = suffixes[middle]
            lcp = self.common(targets, pivots)
            found[active] = is_equal = lcp == self._depth
            is_greater = ~is_equal & (
                self._data[targets + lcp] > self._data[pivots + lcp]
            )
            low[active] = np.where(
                is_greater | is_equal, middle + is_greater, low[active]
            )
            high[active] = np.where(is_greater, high[active], middle)
            active = active[low[active] < high[active]]
        return low, found
