"""In-memory bin packing: best-fit decreasing followed by an exchange-based local search."""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence

import numpy as np

# A bin is a list of item sizes; items of equal size are interchangeable.
Bin = list[int]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins: list[Bin] = []
    residuals: list[int] = []
    bins_by_residual: dict[int, list[Bin]] = defaultdict(list)
    for size in sorted(sizes, reverse=True):
        idx = bisect_left(residuals, size)
        if idx == len(residuals):
            residual, best_bin = capacity, []
            bins.append(best_bin)
        else:
            residual = residuals.pop(idx)
            best_bin = bins_by_residual[residual].pop()
        best_bin.append(size)
        if residual > size:
            insort(residuals, residual - size)
            bins_by_residual[residual - size].append(best_bin)
    return bins


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Exchange items between underfull bins as long as the sum of squared loads increases.

    An exchange is a move, a 1-for-1 swap or a 2-for-1 swap. The squared objective favours fuller bins,
    concentrating free capacity in a few bins until they are empty. The search stops at a local optimum
    or when the bin count reaches its lower bound.
    """
    lower_bound = bin_count_lower_bound(
        [size for items in bins for size in items], capacity
    )
    while len(bins) > lower_bound and _ExchangePass(bins, capacity).run():
        bins = [items for items in bins if items]
    return bins


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return the Martello-Toth lower bound on the number of bins.

    Items larger than half the capacity each need their own bin, whose remaining space may be too small
    for other items.
    """
    counts = (
        np.bincount(sizes, minlength=capacity + 1)
        if len(sizes)
        else np.zeros(capacity + 1, int)
    )
    size = np.arange(capacity + 1)
    large_counts = np.where(2 * size > capacity, counts, 0)
    overflow = np.cumsum(
        (size * (counts - large_counts - large_counts[::-1]))[::-1]
    ).max()
    return int(large_counts.sum() + max(0, -(-overflow // capacity)))


class _ExchangePass:
    """One local search pass that applies the best exchange for each underfull bin, in descending load order."""

    def __init__(self, bins: list[Bin], capacity: int) -> None:
        self._capacity = capacity
        self._bins = sorted(
            (items for items in bins if sum(items) < capacity), key=sum, reverse=True
        )
        self._bundles = [_bundles(items) for items in self._bins]
        self._available = [True] * len(self._bins)
        # Indexed by the total size of one or two items: candidate donor bins (emptiest last) and their minimum load.
        self._givers: dict[int, list[int]] = defaultdict(list)
        self._lowest_fill = np.full(capacity + 1, 2 * capacity)
        for bin_idx, bundles in enumerate(self._bundles):
            self._lowest_fill[list(bundles)] = sum(self._bins[bin_idx])
            for total in bundles:
                self._givers[total].append(bin_idx)

    def run(self) -> bool:
        """Run the pass and return whether any bin changed. Each bin takes part in at most one exchange."""
        return any(
            [
                self._fill(bin_idx)
                for bin_idx in range(len(self._bins))
                if self._available[bin_idx]
            ]
        )

    def _fill(self, receiver: int) -> bool:
        self._withdraw(receiver)
        load = sum(self._bins[receiver])
        outgoing_sizes = np.array([0, *self._bundles[receiver]])
        deltas = np.arange(1, self._capacity - load + 1)
        gains = deltas * (
            load + deltas - self._lowest_fill[outgoing_sizes[:, None] + deltas]
        )
        row, column = divmod(int(gains.argmax()), len(deltas))
        if gains[row, column] <= 0:
            return False
        size_out = int(outgoing_sizes[row])
        size_in = int(outgoing_sizes[row] + deltas[column])
        donor = self._givers[size_in][-1]
        self._withdraw(donor)
        for source, target, total in (
            (donor, receiver, size_in),
            (receiver, donor, size_out),
        ):
            for size in self._bundles[source].get(total, ()):
                self._bins[source].remove(size)
                self._bins[target].append(size)
        return True

    def _withdraw(self, bin_idx: int) -> None:
        self._available[bin_idx] = False
        for total in self._bundles[bin_idx]:
            donors = self._givers[total]
            if donors and donors[-1] == bin_idx:
                while donors and not self._available[donors[-1]]:
                    donors.pop()
                self._lowest_fill[total] = (
                    sum(self._bins[donors[-1]]) if donors else 2 * self._capacity
                )


def _bundles(items: Bin) -> dict[int, tuple[int, ...]]:
    """Map each total size achievable with one or two items to a combination with that total."""
    sizes = set(items)
    pairs = {
        a + b: (a, b)
        for a in sizes
        for b in sizes
        if a < b or (a == b and items.count(a) > 1)
    }
    return pairs | {size: (size,) for size in sizes}
