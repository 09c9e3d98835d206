"""Star schema with one fact row per URL and three dimensions, and the logic to upsert listings into it."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darlake.functions.numbers import parse_decimal
from darlake.functions.predicates import all_not_null
from darlake.functions.text import remove
from darlake.operators.cleaning import normalize_nulls
from darlake.operators.joins import is_broadcastable, lookup_joins
from darlake.operators.ordering import with_row_number
from darlake.schema import DEFAULT_TYPE, FACT_SCHEMA, AMENITY_FLAGS, UNKNOWN, Schema
from darlake.session import run_concurrently, materialize

# Larger surface areas (m²) are treated as typos: the value is set to null and the listing is kept.
MAX_SURFACE = 50_000

# Sort keys that define arrival order, for combined listings and as-delivered listings respectively.
# Every sort key must list the batch timestamp, then any string columns, then the row sequence number.
ARRIVAL_ORDER = ("batch_at", "source", "ingest_seq")
DELIVERY_ORDER = ("batch_at", "ingest_seq")

# With ``updated_at``, these form the full sort key of the record that set the price. Null for imported facts.
UPDATE_KEY_SCHEMA: Schema = {"updated_via": "string", "updated_seq": "bigint"}
LOADED_FACT_SCHEMA: Schema = {**FACT_SCHEMA, **UPDATE_KEY_SCHEMA}
_VERSION_COLUMNS = ("updated_at", *UPDATE_KEY_SCHEMA)
_UPDATE_COLUMNS = (*_VERSION_COLUMNS, "prix", "surface_m2")
FACT_UPDATE_SCHEMA: Schema = {
    name: LOADED_FACT_SCHEMA[name] for name in ("id", *_UPDATE_COLUMNS)
}


@dataclass(frozen=True)
class Dimension:
    """A dimension table, its surrogate key, and its natural key columns as named in the table and in listings."""

    table: str
    key: str
    members: tuple[str, ...]
    listing_columns: tuple[str, ...]


LOCATION = Dimension(
    "dim_localisation", "id_loc", ("ville", "quartier"), ("ville", "quartier")
)
PROPERTY_TYPE = Dimension("dim_type_bien", "id_type", ("type_bien",), ("type_bien",))
SOURCE = Dimension("dim_source", "id_source", ("site_source",), ("source",))
DIMENSIONS = (LOCATION, PROPERTY_TYPE, SOURCE)

Dimensions = Mapping[Dimension, DataFrame]

# Primary key and foreign keys of the fact table.
FACT_KEYS = ("id", *(dimension.key for dimension in DIMENSIONS))


@dataclass(frozen=True)
class ChangeSet:
    """Changes from one load: new dimension members, new facts, and updates matching ``FACT_UPDATE_SCHEMA``."""

    members: Dimensions
    facts: DataFrame
    updates: DataFrame


@dataclass(frozen=True)
class Star:
    """A fact table with some or all of its dimension tables."""

    facts: DataFrame
    dimensions: Dimensions

    def listings(self, only: Sequence[Dimension] | None = None) -> DataFrame:
        """Left join the facts to their dimensions, using listing column names. Unmatched keys yield nulls."""
        lookups = {
            (dimension.key,): _rename_to_listing_columns(dimension, dim_df)
            for dimension, dim_df in self.dimensions.items()
            if only is None or dimension in only
        }
        return lookup_joins(self.facts, lookups, "left", salt_by=["id"])

    def merged(self, changes: ChangeSet) -> "Star":
        """Return a new ``Star`` with the change set applied."""
        return Star(
            apply_updates(self.facts, changes.updates).unionByName(changes.facts),
            {
                dim: dim_df.unionByName(changes.members[dim])
                for dim, dim_df in self.dimensions.items()
            },
        )


def coerce_text_records(records: DataFrame) -> DataFrame:
    """Parse the numeric columns of manually created CSV records, whose prices may be formatted strings."""
    return records.withColumns(
        {
            "prix": parse_decimal(remove(F.col("prix"), "[^0-9.]")),
            "surface_m2": parse_decimal(F.col("surface_m2"), signed=True),
            **{
                flag: parse_decimal(F.col(flag), signed=True).try_cast("int")
                for flag in AMENITY_FLAGS
            },
        }
    )


def prepare_for_load(listings: DataFrame) -> DataFrame:
    """Fill missing amenity flags and dimension values with defaults, and null out surfaces above ``MAX_SURFACE``."""
    if "quartier" not in listings.columns:
        listings = listings.withColumn("quartier", F.lit(UNKNOWN))
    defaults = {
        "quartier": UNKNOWN,
        "ville": UNKNOWN,
        "source": UNKNOWN,
        "type_bien": DEFAULT_TYPE,
    }
    return (
        normalize_nulls(listings)
        .withColumn(
            "surface_m2",
            F.when(F.col("surface_m2") <= MAX_SURFACE, F.col("surface_m2")),
        )
        .fillna({**defaults, **dict.fromkeys(AMENITY_FLAGS, 0)})
    )


def resolve_keys(listings: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add each dimension's surrogate key, or null if unmatched. Duplicate members do not cause join fan-out."""

    def build_lookup(dimension: Dimension) -> DataFrame:
        grouped = _rename_to_listing_columns(dimension, dimensions[dimension]).groupBy(
            *dimension.listing_columns
        )
        return grouped.agg(F.min(dimension.key).alias(dimension.key))

    return lookup_joins(
        listings, {dim.listing_columns: build_lookup(dim) for dim in dimensions}, "left"
    )


def new_members(
    dimensions: Dimensions, listings: DataFrame, in_use: Mapping[str, int] | None = None
) -> Dimensions:
    """Find new dimension members in the prepared listings and assign them keys above the current maximum.

    ``in_use`` holds the maximum value of each key used elsewhere, so new keys never match orphaned facts.
    """
    columns = [
        column for dimension in dimensions for column in dimension.listing_columns
    ]
    candidates = materialize(listings.select(*columns).distinct())

    def build_new_rows(dimension: Dimension, dim_df: DataFrame) -> DataFrame:
        members = (
            candidates.select(*dimension.listing_columns)
            .toDF(*dimension.members)
            .distinct()
        )
        unmatched = members.join(dim_df, list(dimension.members), "left_anti")
        max_id = max(
            _get_max_ids(dim_df, dimension.key)[dimension.key],
            (in_use or {}).get(dimension.key, 0),
        )
        new_rows = with_row_number(
            unmatched, dimension.members, dimension.key, start=max_id + 1
        )
        return new_rows.select(dimension.key, *dimension.members)

    results = run_concurrently(
        listings.sparkSession,
        *(partial(build_new_rows, *entry) for entry in dimensions.items()),
    )
    return dict(zip(dimensions, results))


def deduplicate_by_url(
    listings: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return one row per URL: price and surface from the latest record, even if null, the rest from the earliest."""
    attributes = [
        name
        for name in FACT_SCHEMA
        if name in listings.columns and name not in ("url", *_UPDATE_COLUMNS)
    ]
    dim_columns = [
        column for dimension in DIMENSIONS for column in dimension.listing_columns
    ]
    first = F.struct(*attributes, *dim_columns, F.col("batch_at").alias("created_at"))
    last = F.struct(
        F.col("batch_at").alias("updated_at"),
        F.concat_ws("\0", *order_by[1:-1]).alias("updated_via"),
        F.col(order_by[-1]).cast("bigint").alias("updated_seq"),
        *(
            F.col(name).try_cast(FACT_SCHEMA[name]).alias(name)
            for name in ("prix", "surface_m2")
        ),
    )
    sort_key = F.struct(*order_by)
    per_url = listings.groupBy("url").agg(
        F.min_by(first, sort_key).alias("first"), F.max_by(last, sort_key).alias("last")
    )
    return per_url.select("url", "first.*", "last.*")


def plan_changes(
    dimensions: Dimensions,
    url_index: DataFrame,
    in_use: Mapping[str, int],
    listings: DataFrame,
    order_by: Sequence[str],
) -> ChangeSet:
    """Compute the change set for upserting ``listings``, which must be stored or materialized.

    The fact table is not needed: ``url_index`` holds its (url, id) pairs and is not shuffled for small batches.
    ``in_use`` holds the maximum of each ``FACT_KEYS`` column. New IDs start above these and may have gaps.
    """
    batch = prepare_for_load(listings)
    if is_broadcastable(urls := batch.select("url")):
        url_index = url_index.join(F.broadcast(urls), "url", "left_semi")

    def match_urls() -> DataFrame:
        # The deduplicated batch is already partitioned and sorted by URL, which a sort-merge join reuses.
        matched = deduplicate_by_url(batch, order_by).join(
            url_index.hint("merge"), "url", "left"
        )
        return with_row_number(matched, (), "new_id", start=in_use["id"] + 1)

    find_members = partial(new_members, dimensions, batch, in_use)
    matched, members = run_concurrently(listings.sparkSession, match_urls, find_members)
    updated_dimensions = {
        dim: dim_df.unionByName(members[dim]) for dim, dim_df in dimensions.items()
    }
    inserts = matched.filter(F.col("id").isNull()).withColumn("id", F.col("new_id"))
    return ChangeSet(
        members=members,
        facts=resolve_keys(inserts, updated_dimensions).select(*LOADED_FACT_SCHEMA),
        updates=matched.filter(all_not_null("id")).select(*FACT_UPDATE_SCHEMA),
    )


def apply_updates(facts: DataFrame, updates: DataFrame) -> DataFrame:
    """Update each fact with the price and surface of its latest record, even if updates arrive out of order."""
    latest = updates.groupBy("id").agg(
        F.max(F.struct(*_UPDATE_COLUMNS)).alias("update")
    )
    if is_broadcastable(updates):
        latest = F.broadcast(latest)
    update = F.col("update")
    is_same_or_newer = F.struct(
        *(update[name].alias(name) for name in _VERSION_COLUMNS)
    ) >= F.struct(*_VERSION_COLUMNS)
    should_update = update.isNotNull() & (
        F.col("updated_seq").isNull() | is_same_or_newer
    )
    updated_columns = {
        name: F.when(should_update, update[name]).otherwise(F.col(name))
        for name in _UPDATE_COLUMNS
    }
    return (
        facts.join(latest, "id", "left")
        .withColumns(updated_columns)
        .select(*LOADED_FACT_SCHEMA)
    )


def summarize_dimension_growth(
    before: Star, after: Star, dimension: Dimension
) -> DataFrame:
    """Return each dimension member's ``is_new`` flag, total and inserted fact counts, and mean price after a load."""

    def is_new(key: str, existing_df: DataFrame) -> Column:
        return F.col(key) > _get_max_ids(existing_df, key)[key]

    totals = after.facts.groupBy(dimension.key).agg(
        F.count("*").alias("nb_annonces"),
        F.count_if(is_new("id", before.facts)).alias("inserted"),
        F.avg(F.col("prix").cast("double")).alias("prix_moyen"),
    )
    members = after.dimensions[dimension].withColumn(
        "is_new", is_new(dimension.key, before.dimensions[dimension])
    )
    report = members.join(totals, dimension.key, "left").fillna(
        0, ["nb_annonces", "inserted"]
    )
    return report.drop(dimension.key)


def _rename_to_listing_columns(dimension: Dimension, dim_df: DataFrame) -> DataFrame:
    return dim_df.select(dimension.key, *dimension.members).toDF(
        dimension.key, *dimension.listing_columns
    )


def _get_max_ids(df: DataFrame, *keys: str) -> dict[str, int]:
    return (
        df.agg(*(F.zeroifnull(F.max(key)).alias(key) for key in keys)).first().asDict()
    )
