"""Distribution statistics for numeric columns: summaries, histograms, box plots, correlations and trends."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darlake.functions.predicates import all_not_null
from darlake.functions.statistics import pearson_corr, sample_skewness, is_non_constant
from darlake.operators.aggregates import aggregate_with_medians, aggregate_with_total
from darlake.operators.joins import lookup_join
from darlake.operators.quantiles import (
    QUARTILES,
    compute_column_quantiles,
    compute_group_quantiles,
)
from darlake.session import create_local_dataframe, materialize

# Box-plot whiskers extend up to this many interquartile ranges beyond the quartiles.
WHISKER_IQR_MULTIPLIER = 1.5
# Absolute skewness above which a log transform of the label is recommended.
SKEW_LIMIT = 1


def describe(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles, one row per column."""
    numeric_df = frame.select(*(F.col(name).cast("double") for name in columns))
    quartiles = compute_column_quantiles(numeric_df, columns, list(QUARTILES.values()))

    def summarize_column(name: str) -> Column:
        column_quartiles = dict(zip(QUARTILES, quartiles.get(name, ())))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("nb_values"),
            F.avg(name).alias("mean"),
            F.stddev_samp(name).alias("std"),
            F.min(name).alias("min_value"),
            *(
                F.lit(column_quartiles.get(quartile)).cast("double").alias(quartile)
                for quartile in QUARTILES
            ),
            F.max(name).alias("max_value"),
        )

    return numeric_df.agg(
        F.array(*map(summarize_column, columns)).alias("columns")
    ).select(F.inline("columns"))


def unpivot_to_series(frame: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Unpivot columns into rows of ``column_name``, ``bins`` and ``value`` for ``histogram``."""
    series = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(count).alias("bins"),
            F.col(name).alias("value"),
        )
        for name, count in bins.items()
    )
    return frame.select(F.inline(F.array(*series)))


def series_stats(value: Column) -> list[Column]:
    """Return aggregates for the histogram bounds (``low``, ``high``), ``series_mean`` and ``series_std``."""
    margin = F.when(is_non_constant(value), 0.0).otherwise(0.5)
    return [
        (F.min(value) - margin).alias("low"),
        (F.max(value) + margin).alias("high"),
        F.avg(value).alias("series_mean"),
        F.stddev_samp(value).alias("series_std"),
    ]


def bin_number(value: Column, low: Column, high: Column, bins: Column) -> Column:
    """Return a value's 1-based bin. Multiplying before dividing keeps an integer on an edge in the upper bin."""
    return F.least(F.floor((value - low) * bins / (high - low)) + 1, bins).cast("int")


def histogram(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute a histogram of ``value`` per series with ``bins`` equal-width bins, including empty ones.

    Bins include their lower edge, and the last also includes its upper edge. The range of a constant series
    is padded by 0.5 on each side. Rows include ``series_mean`` and ``series_std``. The input is read twice.
    """
    keys = list(keys)
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    bins = F.col("bins")
    values = series.filter(value.isNotNull())
    ranges = materialize(values.groupBy(*keys, "bins").agg(*series_stats(value)))
    bin_no = bin_number(value, low, high, bins)
    counts = (
        lookup_join(values, ranges.select(*keys, low, high), keys)
        .groupBy(*keys, bin_no.alias("bin_no"))
        .count()
    )

    def get_bin_edge(index: Column) -> Column:
        return F.when(index == bins, high).otherwise(low + (high - low) * index / bins)

    all_bins = ranges.withColumn("bin_no", F.explode(F.sequence(F.lit(1), bins)))
    return all_bins.join(counts, [*keys, "bin_no"], "left").select(
        *keys,
        "bin_no",
        get_bin_edge(F.col("bin_no") - 1).alias("lower_edge"),
        get_bin_edge(F.col("bin_no")).alias("upper_edge"),
        F.zeroifnull("count").alias("nb_values"),
        "series_mean",
        "series_std",
    )


def box_stats(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count of ``value`` per non-null key."""
    keys = list(keys)
    values = series.filter(all_not_null(*keys, "value"))
    quartiles = materialize(compute_group_quantiles(values, "value", QUARTILES, keys))
    value = F.col("value")
    iqr_margin = WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    is_inlier = value.between(F.col("q1") - iqr_margin, F.col("q3") + iqr_margin)
    return (
        lookup_join(values, quartiles, keys)
        .groupBy(*quartiles.columns)
        .agg(
            F.min(F.when(is_inlier, value)).alias("whisker_low"),
            F.max(F.when(is_inlier, value)).alias("whisker_high"),
            F.count_if(~is_inlier).alias("nb_outliers"),
        )
    )


def correlations(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for each ordered pair of columns, over rows where both are non-null.

    The upper triangle is computed in one pass; each task shuffles only one partial aggregate per pair.
    """
    matrix_cells = create_local_dataframe(
        frame.sparkSession,
        (
            {
                "a": min(row, column),
                "b": max(row, column),
                "column_a": name_a,
                "column_b": name_b,
            }
            for row, name_a in enumerate(columns)
            for column, name_b in enumerate(columns)
        ),
        {"a": "int", "b": "int", "column_a": "string", "column_b": "string"},
    )
    vectors = frame.select(
        F.array(*(F.col(name).cast("double") for name in columns)).alias("numbers")
    )
    pairs = (
        vectors.select("numbers", F.posexplode("numbers").alias("a", "x"))
        .select("a", "x", F.posexplode("numbers").alias("b", "y"))
        .filter(F.col("a") <= F.col("b"))
    )
    upper_triangle = pairs.groupBy("a", "b").agg(
        F.regr_count("y", "x").alias("nb_pairs"),
        pearson_corr(F.col("x"), F.col("y")).alias("correlation"),
    )
    return matrix_cells.join(upper_triangle, ["a", "b"], "left").select(
        "column_a",
        "column_b",
        F.zeroifnull("nb_pairs").alias("nb_pairs"),
        "correlation",
    )


def trend_lines(frame: DataFrame, x: str, y: str, by: str) -> DataFrame:
    """Fit a least-squares line of ``y`` on ``x`` per group and overall (``'all'``); null below three rows."""
    fitted = aggregate_with_total(
        frame.select(by, x, y).filter(all_not_null(x, y)),
        by,
        slope=F.when(
            is_non_constant(F.col(x)),
            F.when(is_non_constant(F.col(y)), F.regr_slope(y, x)).otherwise(0.0),
        ),
        intercept=F.when(is_non_constant(F.col(x)), F.regr_intercept(y, x)),
        correlation=pearson_corr(F.col(x), F.col(y)),
    )
    has_min_rows = F.col("nb_annonces") >= 3
    return fitted.select(
        F.when(F.col("is_total"), "all").otherwise(F.col(by)).alias(by),
        "nb_annonces",
        *(
            F.when(has_min_rows, F.col(name)).alias(name)
            for name in ("slope", "intercept", "correlation")
        ),
        F.when(has_min_rows, F.col("correlation") ** 2).alias("r2"),
    )


def label_skew(prepared: DataFrame) -> DataFrame:
    """Compute the skewness of the raw and log price, and flag whether a log transform is recommended."""
    price = F.col("prix")
    stats = aggregate_with_medians(
        prepared,
        [],
        {"prix_median": "prix"},
        nb_rows=F.count("*"),
        prix_moyen=F.avg(price),
        skew_prix=sample_skewness(price),
        skew_log_prix=sample_skewness(F.log1p(price)),
    )
    is_skewed = F.coalesce(F.abs("skew_prix") > SKEW_LIMIT, F.lit(False))
    return stats.select(
        "nb_rows",
        "prix_moyen",
        "prix_median",
        "skew_prix",
        "skew_log_prix",
        is_skewed.alias("warn_skewed"),
    )
