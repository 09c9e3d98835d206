"""Exact quantiles of columns and groups of any size.

Spark's ``percentile`` keeps all distinct values of a group in one task's memory. This module instead
builds a histogram of narrow, ordered buckets and only inspects the buckets that contain a target
rank. Prices span a few tens of thousands of buckets, regardless of the row count.
"""

import math
import operator
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# The relative width of a bucket is about 1 / resolution. Histograms collected to the driver start at
# the coarse resolution, which limits them to a few thousand buckets.
_RESOLUTION = 4096
_COARSE_RESOLUTION = 256


def compute_group_quantiles(
    frame: DataFrame, column: str, probabilities: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    """Return linearly interpolated quantiles and ``nb_values`` for each group that has values.

    Evaluated lazily in one scan. Duplicate values are pre-aggregated before the shuffle. The only step
    partitioned by group alone reads one row per bucket, and only target buckets are sorted, each separately.
    """
    value = F.col("_value")
    weight = F.col("_weight")
    offset = F.col("_before")
    ranks = {
        name: (F.col("nb_values") - 1) * probability
        for name, probability in probabilities.items()
    }

    def contains_rank(rank: Column) -> Column:
        return rank.between(offset, offset + weight - 1)

    def interpolate(rank: Column) -> Column:
        lower, upper = (
            F.max(F.when(contains_rank(round_fn(rank)), value))
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * (rank % 1)

    counts = (
        frame.dropna(subset=[column])
        .groupBy(*by, F.col(column).alias("_value"))
        .agg(F.count("*").alias("_weight"))
        .select(
            F.struct(*by).alias("_group"),
            _log_bucket(value, _RESOLUTION).alias("_bucket"),
            value,
            weight,
        )
    )
    running_window = Window.partitionBy("_group").orderBy("_bucket")
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Joining on a struct is null-safe and lets both branches reuse the shuffle of the counts.
    join_key = F.struct("_group", "_bucket").alias("_cell")
    target_buckets = (
        counts.groupBy("_group", "_bucket")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            join_key,
            weight,
            (F.sum(weight).over(running_window) - weight).alias("_before"),
            F.sum(weight).over(unbounded_window).alias("nb_values"),
        )
        .filter(
            reduce(
                operator.or_,
                (
                    (rank > offset - 1) & (rank < offset + weight)
                    for rank in ranks.values()
                ),
            )
        )
        .drop("_weight")
    )
    return (
        counts.select(join_key, value, weight)
        .join(target_buckets.hint("shuffle_hash"), "_cell")
        .withColumn(
            "_before",
            offset
            + F.sum(weight).over(Window.partitionBy("_cell").orderBy(value))
            - weight,
        )
        .groupBy(*(F.col(f"_cell._group.{key}").alias(key) for key in by), "nb_values")
        .agg(*(interpolate(rank).alias(name) for name, rank in ranks.items()))
    )


def compute_column_quantiles(
    frame: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Return linearly interpolated quantiles of each column that has values. ``frame`` should be materialized."""

    def get_adjacent_ranks(count: int) -> list[int]:
        return [
            round_fn((count - 1) * probability)
            for probability in probabilities
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(rank: float, values: Mapping[int, float]) -> float:
        lower = values[math.floor(rank)]
        upper = values[math.ceil(rank)]
        return lower if lower == upper else lower + (upper - lower) * (rank % 1)

    return {
        column: [
            interpolate((count - 1) * probability, values)
            for probability in probabilities
        ]
        for column, (count, values) in compute_order_statistics(
            frame, columns, get_adjacent_ranks
        ).items()
    }


def column_medians(frame: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the median of each column that has values. ``frame`` should be materialized."""
    return {
        column: median
        for column, (median,) in compute_column_quantiles(frame, columns, [0.5]).items()
    }


def compute_order_statistics(
    frame: DataFrame, columns: Sequence[str], get_ranks: Callable[[int], Iterable[int]]
) -> dict[str, tuple[int, dict[int, float]]]:
    """Return the value count and the values at zero-based ranks ``get_ranks(count)`` per non-empty column.

    Each pass builds a histogram, so only bucket summaries are shuffled and collected. A rank is resolved
    once it is first or last in its bucket, or the bucket has one distinct value; otherwise the next pass
    splits that bucket into thousands of sub-buckets. A billion distinct values take about three passes.
    """
    results: dict[str, tuple[int, dict[int, float]]] = {}
    pending_ranges: dict[_ValueRange, set[int]] = {
        _ValueRange(column): set() for column in columns
    }
    while pending_ranges:
        next_ranges = defaultdict(set)
        for value_range, buckets in _count_buckets(frame, list(pending_ranges)).items():
            offsets = list(
                accumulate((size for _, _, size in buckets), initial=value_range.start)
            )
            _, values = results.setdefault(value_range.column, (offsets[-1], {}))
            for rank in pending_ranges[value_range] or get_ranks(offsets[-1]):
                index = bisect_right(offsets, rank) - 1
                low, high, _ = buckets[index]
                if low == high or rank == offsets[index]:
                    values[rank] = low
                elif rank == offsets[index + 1] - 1:
                    values[rank] = high
                else:
                    next_ranges[
                        _ValueRange(value_range.column, offsets[index], (low, high))
                    ].add(rank)
        pending_ranges = next_ranges
    return results


@dataclass(frozen=True)
class _ValueRange:
    """An inclusive range of a column's values. ``start`` is the global rank of its smallest value."""

    column: str
    start: int = 0
    bounds: tuple[float, float] | None = None

    def bucket(self) -> Column:
        value = F.col(self.column)
        if self.bounds is None:
            return F.when(~F.isnan(value), _log_bucket(value, _COARSE_RESOLUTION))
        low, high = self.bounds
        return F.when(
            value.between(low, high),
            F.floor((value - low) / (high - low) * _RESOLUTION),
        )


def _log_bucket(value: Column, resolution: int) -> Column:
    """Map a value to a monotonically non-decreasing bucket index on a symmetric log scale."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value.cast("double"))) * resolution)


def _count_buckets(
    frame: DataFrame, ranges: Sequence[_ValueRange]
) -> dict[_ValueRange, list[tuple[float, float, int]]]:
    """Return each range's buckets as ordered ``(min, max, count)`` tuples, computed in one pass."""
    bucketed_values = (
        F.struct(
            value_range.bucket().alias("bucket"),
            F.col(value_range.column).alias("value"),
        )
        for value_range in ranges
    )
    if all(value_range.bounds for value_range in ranges):
        # Predicate pushdown on the bounds lets later passes skip row groups and explode fewer rows.
        frame = frame.filter(
            reduce(
                or_,
                (
                    F.col(value_range.column).between(*value_range.bounds)
                    for value_range in ranges
                ),
            )
        )
    bucket_stats = (
        frame.select(F.posexplode(F.array(*bucketed_values)).alias("range", "cell"))
        .filter(F.col("cell.bucket").isNotNull())
        .groupBy("range", "cell.bucket")
        .agg(F.min("cell.value"), F.max("cell.value"), F.count("*"))
    )
    buckets = defaultdict(list)
    for index, _, *bucket in sorted(zip(*bucket_stats.toArrow().to_pydict().values())):
        buckets[ranges[index]].append(tuple(bucket))
    return buckets
