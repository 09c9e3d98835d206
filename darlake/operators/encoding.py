"""Label encoding for categorical columns.

Codes are stored in a lookup table instead of a list inside a fitted ``StringIndexer``, because
cities are free text and their cardinality is unbounded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darlake.functions.predicates import all_not_null
from darlake.operators.joins import is_broadcastable, lookup_join, lookup_joins
from darlake.operators.ordering import with_row_number

_CODES_SCHEMA = "column_name string, label string, code int"


def count_categories(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each non-null ``label`` per ``column_name``, computed in one pass."""
    labels = frame.unpivot([], list(columns), "column_name", "label").filter(
        all_not_null("label")
    )
    return labels.groupBy("column_name", "label").count()


class CategoryEncoder:
    """Maps each value to its 0-based index among its column's fitted values, sorted by code point."""

    def __init__(self, codes: DataFrame, columns: Sequence[str]) -> None:
        self._codes = codes
        self._small = is_broadcastable(codes)
        self.sizes = dict.fromkeys(columns, 0) | dict(
            codes.groupBy("column_name").count().collect()
        )

    @classmethod
    def fit(cls, frame: DataFrame, columns: Sequence[str]) -> "CategoryEncoder":
        """Fit an encoder on the distinct non-null values of each column."""
        labels = count_categories(frame, columns).select("column_name", "label")
        ranked = with_row_number(labels, labels.columns, "place")
        offsets = ranked.groupBy("column_name").agg(F.min("place")).collect()
        offset = F.coalesce(
            *(
                F.when(F.col("column_name") == name, min_rank)
                for name, min_rank in offsets
            ),
            F.lit(0),
        )
        return cls(
            ranked.select(
                *labels.columns, (F.col("place") - offset).cast("int").alias("code")
            ),
            columns,
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, columns: Sequence[str]
    ) -> "CategoryEncoder":
        """Load an encoder written by ``save``."""
        return cls(spark.read.schema(_CODES_SCHEMA).parquet(path), columns)

    def save(self, path: str) -> None:
        """Write the codes as a Parquet table."""
        self._codes.write.parquet(path, "overwrite")

    def encode(self, frame: DataFrame) -> DataFrame:
        """Add ``<column>_enc`` for each column. An unknown value gets the first unused code."""
        lookups = {(column,): self._codes_of(column) for column in self.sizes}
        unknown_codes = {f"{column}_enc": size for column, size in self.sizes.items()}
        return lookup_joins(frame, lookups, "left", self._small).fillna(unknown_codes)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Add the ``label`` for each row's ``column_name`` and ``code``; null for an unused code."""
        return lookup_join(
            encoded, self._codes, ["column_name", "code"], "left", self._small
        )

    def _codes_of(self, column: str) -> DataFrame:
        column_codes = self._codes.filter(F.col("column_name") == column)
        return column_codes.select(
            F.col("label").alias(column), F.col("code").alias(f"{column}_enc")
        )
