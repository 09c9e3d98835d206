"""Top-N selection, row numbering and sampling without shuffling a full table to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from darlake.functions.numbers import seeded_hash
from darlake.session import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row index in the lower bits and the partition ID in the upper bits.
_ROW_BITS = 33


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Order, rows: int = 1
) -> DataFrame:
    """Return the first ``rows`` rows of each group, treating null keys as equal.

    Spark plans this as a group limit on both sides of the shuffle, so each map task emits at most
    ``rows`` rows for a hot key. Unlike ``min_by`` over a struct, this still allows column pruning.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number)
        .filter(F.col("_place") <= rows)
        .drop("_place")
    )


def with_row_number(
    df: DataFrame, order_by: Order, name: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers to a table of any size. An empty ``order_by`` skips the sort.

    Rows are range-partitioned and numbered within each partition; only the partition sizes are
    collected. Checkpointing keeps the numbers stable, since a retry could otherwise reassign them.
    """
    ordered = df.orderBy(*order_by) if order_by else df
    checkpointed = materialize(
        ordered.withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, _ROW_BITS).cast("int")
    sizes = dict(checkpointed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=start
    )
    return checkpointed.withColumn(
        name, F.lit(list(offsets))[partition_id] + F.col(name) % 2**_ROW_BITS
    )


def with_report_rank(
    report: DataFrame, order_by: Order, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank_no`` to a report of bounded cardinality, such as portals, types, bands, columns or days.

    Use ``with_row_number`` when cardinality grows with the data, as it does for cities.
    """
    return report.withColumn(
        "rank_no", F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    )


def preview(df: DataFrame, columns: Sequence[str], head: int, tail: int) -> DataFrame:
    """Return the first and last rows ordered by ``columns`` (nulls last), with their global ``rank_no``.

    Head and tail use top-k scans to avoid a full sort. ``columns`` must order the rows without ties.
    """
    ascending = [F.asc_nulls_last(name) for name in columns]
    descending = [F.desc_nulls_first(name) for name in columns]
    head_df = with_report_rank(df.orderBy(*ascending).limit(head), ascending)
    tail_df = with_report_rank(df.orderBy(*descending).limit(tail), descending)
    tail_df = tail_df.withColumn(
        "rank_no", F.lit(df.count() + 1).cast("bigint") - F.col("rank_no")
    )
    return head_df.unionByName(tail_df.filter(F.col("rank_no") > head)).orderBy(
        "rank_no"
    )


def sample_rows(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Return a uniform sample of exactly ``size`` rows (all rows if fewer), independent of input order."""
    return df.orderBy(seeded_hash(F.col(key), seed, "sample"), key).limit(size)
