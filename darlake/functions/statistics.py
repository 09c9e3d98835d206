"""Replacements for Spark aggregate functions that are biased or raise on constant input."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_non_constant(value: Column) -> Column:
    """Return true when the column has at least two distinct values.

    Variance is unreliable for this check: merging partitions can leave it above 0 for constant input.
    """
    return F.coalesce(F.min(value) < F.max(value), F.lit(False))


def pearson_corr(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation over rows where both values are non-null; null if either is constant there."""
    both_vary = is_non_constant(F.when(y.isNotNull(), x)) & is_non_constant(
        F.when(x.isNotNull(), y)
    )
    return F.when(
        both_vary,
        F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))),
    )


def sample_skewness(value: Column) -> Column:
    """Compute bias-corrected skewness; 0 for constant input and null for fewer than three values."""
    n = F.count(value).cast("double")
    return F.when(
        n >= 3,
        F.zeroifnull(F.when(is_non_constant(value), F.skewness(value)))
        * F.sqrt(n * (n - 1))
        / (n - 2),
    )
