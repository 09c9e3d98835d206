"""Array expressions for selecting elements by precedence and deduplicating keys."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_non_null(values: Column) -> Column:
    """Return the first non-null element, or null if there is none."""
    return F.get(F.array_compact(values), 0)


def take_while(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the elements before the first one for which ``predicate`` is false."""
    first_false_pos = F.array_position(
        F.array_append(F.transform(values, predicate), False), False
    )
    return F.slice(values, 1, first_false_pos.cast("int") - 1)


def first_value_per_key(keys: Column, values: Column) -> Column:
    """Build a map from two parallel arrays, keeping the first value for duplicate keys."""
    unique_keys = F.array_distinct(keys)
    return F.map_from_arrays(
        unique_keys,
        F.transform(unique_keys, lambda key: values[F.array_position(keys, key) - 1]),
    )
