"""Aggregation helpers that extend ``groupBy().agg()`` with exact medians and a grand total row."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darlake.operators.quantiles import column_medians, compute_group_quantiles


def aggregate_with_medians(
    df: DataFrame, by: Sequence[str], medians: Mapping[str, str], **aggregates: Column
) -> DataFrame:
    """Compute the named aggregates and the exact medians of double columns for each ``by`` group.

    ``medians`` maps output names to input columns. The DataFrame is read more than once, so persist
    or materialize it first. If ``by`` is empty, the result always has exactly one row.
    """
    agg_df = df.groupBy(*by).agg(
        *(column.alias(name) for name, column in aggregates.items())
    )
    if not by:
        median_values = column_medians(df, list(medians.values()))
        return agg_df.withColumns(
            {
                name: F.lit(median_values.get(column)).cast("double")
                for name, column in medians.items()
            }
        )
    for name, column in medians.items():
        agg_df = agg_df.unionByName(
            compute_group_quantiles(df, column, {name: 0.5}, by),
            allowMissingColumns=True,
        )
    # Merge each group's aggregate row with its median rows. Unlike a join, groupBy matches null keys.
    return agg_df.groupBy(*by).agg(
        *(F.max(name).alias(name) for name in (*aggregates, *medians))
    )


def aggregate_with_total(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Compute ``nb_annonces`` and the named aggregates per key, plus a grand total row flagged by ``is_total``.

    A rollup of empty input has no total row, so a placeholder row of nulls is added. The count and aggregates ignore it.
    """
    padded_df = df.withColumn("_counted", F.lit(True)).unionByName(
        df.sparkSession.range(1, numPartitions=1).select(
            F.lit(False).alias("_counted")
        ),
        allowMissingColumns=True,
    )
    rollup_df = padded_df.rollup(key).agg(
        (F.grouping(key) == 1).alias("is_total"),
        F.count_if("_counted").alias("nb_annonces"),
        *(column.alias(name) for name, column in aggregates.items()),
    )
    result_df = rollup_df.filter(F.col("is_total") | (F.col("nb_annonces") > 0))
    return result_df.select("is_total", key, "nb_annonces", *aggregates)
