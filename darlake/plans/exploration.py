"""Exploratory data analysis jobs that produce summary tables for charts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darlake.errors import MissingInputError
from darlake.functions.listing import amenity_score, unit_price
from darlake.operators import distributions, profiles, quality
from darlake.operators.star import PROPERTY_TYPE, SOURCE
from darlake.plans.inputs import (
    clean_rows,
    resolve_output_dir,
    read_stored_listings_as_doubles,
)
from darlake.schema import DERIVED_SCHEMA, AMENITY_FLAGS, LISTING_SCHEMA
from darlake.session import run_concurrently, materialize, stage
from darlake.sources.snapshots import latest_snapshot, refresh_snapshots
from darlake.sources.tables import read_table, table_path

NUMERIC_COLUMNS = ("prix", "surface_m2", *AMENITY_FLAGS, *DERIVED_SCHEMA)
HISTOGRAM_BINS = {"prix": 30, "surface_m2": 25, "prix_m2": 25}
TOP_CITIES = 10


def explore_market(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile the clean listings, write the results to ``out_dir/exploration`` and return the summary statistics."""
    root = f"{resolve_output_dir(spark, out_dir)}/exploration"
    clean = stage(clean_rows(spark, data_dir).select(*LISTING_SCHEMA, *DERIVED_SCHEMA))
    if clean.isEmpty():
        raise MissingInputError(
            f"There is no clean snapshot to explore: no listing in {data_dir} survives cleaning."
        )
    analyses = {
        "headline": profiles.headline_figures,
        "segments": profiles.segment_profiles,
        "missing_values": quality.missing_profile,
        "histograms": _build_histograms,
        "amenities": profiles.amenity_profile,
        "correlations": partial(distributions.correlations, columns=NUMERIC_COLUMNS),
    }

    def write_analysis(name: str) -> DataFrame:
        return stage(analyses[name](clean), table_path(root, name))

    summary, *_ = run_concurrently(
        spark, *(partial(write_analysis, name) for name in analyses)
    )
    return summary


def latest_snapshot_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the clean snapshots and return summary statistics for the latest one."""
    root = f"{resolve_output_dir(spark, out_dir)}/snapshots"
    refresh_snapshots(read_table(spark, data_dir, "raw_listings"), root)
    return profiles.headline_figures(latest_snapshot(spark, root))


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of clean listings for each portal and each property type."""
    return profiles.compute_value_shares(
        clean_rows(spark, data_dir), ["source", "type_bien"]
    )


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by number of clean listings."""
    return profiles.get_top_values(clean_rows(spark, data_dir), "ville", TOP_CITIES)


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price and surface area statistics for clean listings by portal, property type and city."""
    required_columns = (
        "source",
        "type_bien",
        "ville",
        "id_annonce",
        "prix",
        "surface_m2",
        "prix_m2",
    )
    return profiles.segment_profiles(
        materialize(clean_rows(spark, data_dir).select(*required_columns))
    )


def amenity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each amenity among clean listings."""
    return profiles.amenity_profile(clean_rows(spark, data_dir))


def price_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price of clean listings by amenity count."""
    return profiles.mean_price_by_amenity_score(clean_rows(spark, data_dir))


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of price, surface area and price per square meter for clean listings."""
    return _build_histograms(
        materialize(clean_rows(spark, data_dir).select(*HISTOGRAM_BINS))
    )


def price_surface_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of price on surface area for clean listings, overall and per property type."""
    return distributions.trend_lines(
        clean_rows(spark, data_dir), "surface_m2", "prix", by="type_bien"
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, with exact quartiles, for each numeric column of the stored listings."""
    return distributions.describe(_read_numeric_facts(spark, data_dir), NUMERIC_COLUMNS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between the numeric columns of the stored listings, excluding nulls pairwise."""
    return distributions.correlations(
        _read_numeric_facts(spark, data_dir), NUMERIC_COLUMNS
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for stored listings: price by portal and surface area by property type."""
    series_structs = (
        F.struct(
            F.lit(measure).alias("measure"),
            F.col(group_column).alias("label"),
            F.col(measure).alias("value"),
        )
        for measure, group_column in (("prix", "source"), ("surface_m2", "type_bien"))
    )
    series = read_stored_listings_as_doubles(
        spark, data_dir, PROPERTY_TYPE, SOURCE
    ).select(F.inline(F.array(*series_structs)))
    return distributions.box_stats(series, ["measure", "label"])


def _build_histograms(clean: DataFrame) -> DataFrame:
    bins = distributions.histogram(
        distributions.unpivot_to_series(clean, HISTOGRAM_BINS), ["column_name"]
    )
    return bins.drop("series_mean", "series_std")


def _read_numeric_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stored_listings_as_doubles(spark, data_dir).withColumns(
        {"prix_m2": unit_price(), "score_equipements": amenity_score()}
    )
