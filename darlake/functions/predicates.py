"""Row predicates written so that Spark can push them down to a Parquet scan."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_PUSHDOWN_VALUES = 500


def isin_pushdown(column: Column, values: Sequence) -> Column:
    """Build an ``isin`` filter for up to ``MAX_PUSHDOWN_VALUES`` values, chunked so that Parquet tests each value."""
    predicates = (
        column.isin(*values[start : start + 10]) for start in range(0, len(values), 10)
    )
    return reduce(operator.or_, predicates, F.lit(False))


def all_not_null(*columns: str) -> Column:
    """Return true when all columns are non-null. ``dropna`` is equivalent but is not pushed down."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))


def null_or_between(number: Column, low: float, high: float) -> Column:
    """Return true when the number is null or within the inclusive bounds."""
    return number.isNull() | number.between(low, high)


def passes_all(rules: Mapping[str, Column]) -> Column:
    """Return true when a row satisfies every rule."""
    return reduce(operator.and_, rules.values())
