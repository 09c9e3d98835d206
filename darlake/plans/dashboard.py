"""Market questions and dashboard views, answered from the stored warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from darlake.operators import market
from darlake.operators.star import DIMENSIONS, LOCATION, PROPERTY_TYPE, SOURCE
from darlake.plans.inputs import clean_rows, resolve_output_dir, read_stored_listings
from darlake.session import run_concurrently, create_local_dataframe, materialize, stage
from darlake.sources.commits import VersionedTables
from darlake.sources.tables import read_table, table_path
from darlake.sources.warehouse import read_star

# What the dashboard reads: each report, published under its name, and the dimensions it needs.
DATASETS = {
    market.market_summary: (LOCATION, SOURCE),
    market.price_by_city: (LOCATION,),
    market.price_by_type: (PROPERTY_TYPE,),
    market.compare_sources: (SOURCE,),
    market.daily_volume: (SOURCE,),
    market.amenity_rates: (),
    market.parking_premium: (),
    market.price_bands: (),
    market.star_view: DIMENSIONS,
    market.flat_view: DIMENSIONS,
}


def clean_city_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """What homes cost in each city, straight from the raw listings through cleaning."""
    return market.price_by_city(
        materialize(clean_rows(spark, data_dir).select("ville", "prix", "surface_m2"))
    )


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the whole stored market in one row."""
    return market.market_summary(
        read_stored_listings(spark, data_dir, LOCATION, SOURCE)
    )


def price_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stored listings cost in each city, dearest first, with exact medians."""
    return market.price_by_city(read_stored_listings(spark, data_dir, LOCATION))


def approx_city_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price quartiles per city, in a single pass."""
    return market.approx_city_prices(read_stored_listings(spark, data_dir, LOCATION))


def price_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices, surfaces and amenity counts for each property type."""
    return market.price_by_type(read_stored_listings(spark, data_dir, PROPERTY_TYPE))


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the portals on volume, price, surface and price coverage."""
    return market.compare_sources(read_stored_listings(spark, data_dir, SOURCE))


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings collected and their mean price per day and portal, newest first."""
    return market.daily_volume(read_stored_listings(spark, data_dir, SOURCE))


def amenity_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of stored listings with each amenity."""
    return market.amenity_rates(read_stored_listings(spark, data_dir))


def parking_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean price of stored listings with and without parking."""
    return market.parking_premium(read_stored_listings(spark, data_dir))


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute the stored listings over six price bands."""
    return market.price_bands(read_stored_listings(spark, data_dir))


def fact_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored listings, per portal and in total."""
    return market.count_facts(read_stored_listings(spark, data_dir, SOURCE))


def star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard view of every fact with its dimensions resolved."""
    return market.star_view(read_stored_listings(spark, data_dir, *DIMENSIONS))


def flat_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard view of priced listings with their amenity flags."""
    return market.flat_view(read_stored_listings(spark, data_dir, *DIMENSIONS))


def dashboard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline measures: volume, price per square metre, last week's listings and the best R²."""
    return market.compute_dashboard_measures(
        read_stored_listings(spark, data_dir),
        read_table(spark, data_dir, "model_metrics"),
    )


def publish_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the eight reports and both views as tables and session views, and list their sizes.

    The warehouse's files are listed once, so all ten describe the same state. They go to a new edition,
    which ``Editions.current`` names only once all are written.
    """
    star = read_star(spark, data_dir)
    editions = VersionedTables(spark, f"{resolve_output_dir(spark, out_dir)}/dashboard")

    def write(folder: str, report, dimensions) -> tuple[DataFrame, dict]:
        table = stage(
            report(star.listings(dimensions)), table_path(folder, report.__name__)
        )
        return table, {
            "dataset": report.__name__,
            "nb_rows": table.count(),
            "nb_columns": len(table.columns),
        }

    with editions.publishing() as folder:
        tables, sizes = zip(
            *run_concurrently(
                spark,
                *(partial(write, folder, *dataset) for dataset in DATASETS.items()),
            )
        )
    for table, size in zip(tables, sizes):
        table.createOrReplaceTempView(size["dataset"])
    return create_local_dataframe(
        spark, sizes, {"dataset": "string", "nb_rows": "bigint", "nb_columns": "int"}
    )
