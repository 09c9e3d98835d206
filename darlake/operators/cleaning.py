"""Clean raw listings: conform the schema, deduplicate and filter out invalid rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darlake.functions.listing import amenity_score, canonical_type, rounded_unit_price
from darlake.functions.numbers import nan_to_null
from darlake.functions.predicates import null_or_between, passes_all
from darlake.functions.text import empty_to_null
from darlake.operators.ordering import keep_first
from darlake.schema import AMENITY_FLAGS, LISTING_SCHEMA

# Listings with the same title and city are treated as duplicates.
DUPLICATE_KEY = ("titre", "ville")

SNAPSHOT_SORT_KEY = ("source", "ville", "prix")

# Default values for columns that are absent from a source.
MISSING_COLUMN_DEFAULTS = {
    **dict.fromkeys(LISTING_SCHEMA, ""),
    **dict.fromkeys(("surface_m2", *AMENITY_FLAGS), 0),
    **dict.fromkeys(("prix", "date_scraping"), None),
}


@dataclass(frozen=True)
class CleaningRules:
    """Valid ranges for price (dirhams) and surface area (m²), and the property type normalizer."""

    price_range: tuple[float, float] = (50_000, 50_000_000)
    surface_range: tuple[float, float] = (10, 10_000)
    standard_type: Callable[[Column], Column] = canonical_type

    def filters(self) -> dict[str, Column]:
        """Return the predicates a row must satisfy, in order, keyed by rejection reason."""
        price = F.col("prix")
        surface = F.col("surface_m2")
        return {
            "no_price_or_surface": price.isNotNull() | surface.isNotNull(),
            "price_range": null_or_between(price, *self.price_range),
            "surface_range": null_or_between(surface, *self.surface_range),
            "no_city": F.col("ville").isNotNull(),
        }


def conform_schema(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, followed by the ``LISTING_SCHEMA`` columns with their declared order and types."""

    def conform_column(name: str) -> Column:
        value = (
            F.col(name) if name in df.columns else F.lit(MISSING_COLUMN_DEFAULTS[name])
        )
        return value.try_cast(LISTING_SCHEMA[name]).alias(name)

    dtypes = dict(df.dtypes)
    return df.select(
        *keep,
        *(
            name if dtypes.get(name) == dtype else conform_column(name)
            for name, dtype in LISTING_SCHEMA.items()
        ),
    )


def union_sources(*dfs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Conform and union sources with different schemas. ``source_rank`` is the index of each row's input DataFrame."""
    ranked_dfs = (
        conform_schema(df, keep).withColumn("source_rank", F.lit(rank))
        for rank, df in enumerate(dfs)
    )
    return reduce(DataFrame.unionByName, ranked_dfs)


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN values and empty strings with null."""
    normalizers = {"string": empty_to_null, "double": nan_to_null}
    return df.withColumns(
        {
            name: normalizers[dtype](F.col(name))
            for name, dtype in df.dtypes
            if dtype in normalizers
        }
    )


def deduplicate_listings(
    raw: DataFrame,
    batch: Sequence[str] = ("batch_at",),
    order: Sequence[str] = ("source", "ingest_seq"),
) -> DataFrame:
    """Conform raw listings and deduplicate within each batch, keeping the first row by ``order``."""
    extra_columns = [name for name in raw.columns if name not in LISTING_SCHEMA]
    return keep_first(
        normalize_nulls(conform_schema(raw, extra_columns)),
        [*batch, *DUPLICATE_KEY],
        order,
    )


def clean_listings(
    raw: DataFrame,
    rules: CleaningRules = CleaningRules(),
    batch: Sequence[str] = ("batch_at",),
    order: Sequence[str] = ("source", "ingest_seq"),
) -> DataFrame:
    """Clean all batches independently in a single shuffle, and add the derived columns.

    Deduplication runs before filtering, so a listing is dropped entirely if its first occurrence is invalid.
    """
    valid_df = deduplicate_listings(raw, batch, order).filter(
        passes_all(rules.filters())
    )
    return valid_df.withColumns(
        {
            "type_bien": rules.standard_type(F.col("type_bien")),
            "prix_m2": rounded_unit_price(),
            "score_equipements": amenity_score(),
        }
    )


def deduplicate_with_counts(raw: DataFrame) -> DataFrame:
    """Keep each listing's first row across batches, by source then ingestion order, and count occurrences in ``nb_copies``."""
    first_record = F.min(F.struct("source", "batch_at", "ingest_seq", "url", "prix"))
    deduped_df = (
        normalize_nulls(raw)
        .groupBy(*DUPLICATE_KEY)
        .agg(first_record.alias("first"), F.count("*").alias("nb_copies"))
    )
    return deduped_df.select(
        "first.ingest_seq",
        *DUPLICATE_KEY,
        "first.source",
        "first.url",
        "first.prix",
        "nb_copies",
    )


def snapshot_order() -> list[Column]:
    """Return the sort expressions for a cleaned snapshot."""
    return [F.asc_nulls_last(name) for name in SNAPSHOT_SORT_KEY]
