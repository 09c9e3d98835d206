"""DartMinHash (Christiani 2020): weighted MinHash whose runtime scales with the number of non-zero weights.

Each element's hash seeds a unit-rate Poisson process of points ("darts") in the (weight, rank) plane.
A dart hits a set if its weight is below the set's weight for that element. Each dart hashes to one
signature bucket, which stores the minimum rank among its hits. The probability that two sets match
in a bucket therefore equals their weighted Jaccard similarity.
"""

import math
from collections.abc import Iterator

import numpy as np

from darlake.llm.arrays import GOLDEN_RATIO_64, mix64, parent_indices, concat_ranges

# The Poisson(1) CDF, scaled to 32 bits.
_POISSON = (
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]) * 2**32
).astype(np.uint64)


def compute_dart_signatures(
    set_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Compute a signature of length ``n_hashes`` per set from (set ID, element hash, positive weight) triples.

    Set IDs must be contiguous from 0. Each signature value is the bit pattern of a bucket's minimum rank.
    """
    total_weights = np.bincount(set_ids, weights)
    min_ranks = np.full((len(total_weights), n_hashes), np.inf)
    # This many darts fill every bucket for most sets. The rest are retried with double the rank limit.
    n_darts = n_hashes * (math.log(n_hashes) + 2)
    while len(set_ids):
        for element_idx, dart_hashes, ranks in _generate_darts(
            elements, weights, n_darts / total_weights[set_ids]
        ):
            buckets = ((dart_hashes >> 32) * n_hashes >> 32).view(np.int64)
            np.minimum.at(
                min_ranks.ravel(), set_ids[element_idx] * n_hashes + buckets, ranks
            )
        unfinished = np.isinf(min_ranks).any(axis=1)[set_ids]
        set_ids = set_ids[unfinished]
        elements = elements[unfinished]
        weights = weights[unfinished]
        n_darts = 2 * n_darts
    return min_ranks.view(np.uint64)


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (element index, dart hash, rank) arrays for darts within each element's weight and rank limit.

    Both axes are split into dyadic intervals. Each pair of intervals defines a region, divided into
    unit-area cells shaped so that only a few extend beyond the target rectangle.
    """
    for weight_level, candidates in _iter_dyadic_intervals(
        weights, np.arange(len(weights))
    ):
        for rank_level, active in _iter_dyadic_intervals(rank_limits, candidates):
            cell_height = 2.0 ** (rank_level - weight_level)
            # Lengths below are measured in cells, relative to the region's origin.
            width = np.minimum(
                (weights[active] - (2**weight_level - 1)) * cell_height, 2**rank_level
            )
            height = np.minimum(
                (rank_limits[active] - (2**rank_level - 1)) / cell_height,
                2**weight_level,
            )
            n_columns = np.ceil(width).astype(np.int64)
            n_cells = n_columns * np.ceil(height).astype(np.int64)
            element_idx = parent_indices(n_cells)
            row, column = np.divmod(concat_ranges(0, n_cells), n_columns[element_idx])

            region_seeds = mix64(
                elements[active] * GOLDEN_RATIO_64
                + np.uint64(weight_level << 8 | rank_level)
            )
            cell_seeds = mix64(
                region_seeds[element_idx]
                + (row << 32 | column).view(np.uint64) * GOLDEN_RATIO_64
            )
            dart_counts = np.searchsorted(_POISSON, cell_seeds >> 32)
            cell_idx = parent_indices(dart_counts)
            darts = mix64(
                cell_seeds[cell_idx]
                + concat_ranges(1, dart_counts).view(np.uint64) * GOLDEN_RATIO_64
            )
            x = column[cell_idx] + (darts >> 32) * 2.0**-32
            y = row[cell_idx] + (darts & 0xFFFFFFFF) * 2.0**-32
            element_idx = element_idx[cell_idx]
            hits = np.flatnonzero((x < width[element_idx]) & (y < height[element_idx]))
            yield active[element_idx[hits]], mix64(
                darts[hits]
            ), 2**rank_level - 1 + y[hits] * cell_height


def _iter_dyadic_intervals(
    limits: np.ndarray, indices: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each level n with the indices whose limit extends into the interval [2^n - 1, 2^(n+1) - 1)."""
    level = 0
    while len(indices):
        yield level, indices
        level += 1
        indices = indices[limits[indices] > 2**level - 1]
