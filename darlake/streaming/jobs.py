"""Single-purpose streaming jobs. Each starts a query that can restart without losing or duplicating rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from darlake.functions.listing import canonical_type, rounded_unit_price
from darlake.models.forest_store import ForestStore, PriceEstimator
from darlake.operators.cleaning import clean_listings, normalize_nulls
from darlake.operators.extraction import extract_listings
from darlake.operators.features import engineer_features
from darlake.operators.star import DELIVERY_ORDER
from darlake.schema import FILE_LISTING_SCHEMA, Schema
from darlake.session import materialize
from darlake.sources.csv_files import parse_typed_records
from darlake.sources.warehouse import Warehouse
from darlake.streaming.landing import Feed
from darlake.streaming.volume import DailyVolume

SCORE_SCHEMA: Schema = {
    "ingest_seq": "bigint",
    "url": "string",
    "prix_predit": "double",
}


def ingest_files(spark: SparkSession, feed: Feed, output_path: str) -> StreamingQuery:
    """Parse incoming CSV files into typed records and append them to a Parquet table."""
    records = parse_typed_records(feed.read(spark, "landing_files")).select(
        *FILE_LISTING_SCHEMA
    )
    return feed.writer(records).start(output_path, "parquet")


def extract_pages(spark: SparkSession, feed: Feed, output_path: str) -> StreamingQuery:
    """Extract listings from incoming detail pages and append them to a Parquet table partitioned by source."""
    listings = extract_listings(feed.read(spark, "detail_pages"))
    return feed.writer(listings).start(output_path, "parquet", partitionBy="source")


def upsert_listings(
    spark: SparkSession, feed: Feed, warehouse: Warehouse
) -> StreamingQuery:
    """Upsert incoming raw listings into the warehouse without cleaning them."""

    def upsert_batch(batch_df: DataFrame, key: str) -> None:
        warehouse.load(materialize(batch_df), DELIVERY_ORDER, key)

    return feed.each_round(feed.read(spark, "raw_listings"), upsert_batch)


def retrain_forest(
    spark: SparkSession, feed: Feed, store: ForestStore
) -> StreamingQuery:
    """Train the forest on the first micro-batch of raw listings, then incrementally on each later one."""

    def train_on_batch(batch_df: DataFrame, key: str) -> None:
        store.train(
            engineer_features(clean_listings(batch_df)), incremental=True, key=key
        )

    return feed.each_round(feed.read(spark, "raw_listings"), train_on_batch)


def score_listings(
    spark: SparkSession, feed: Feed, estimator: PriceEstimator, output_path: str
) -> StreamingQuery:
    """Write a predicted price for each incoming raw listing to a Parquet table partitioned by micro-batch."""

    def score_batch(batch_df: DataFrame, key: str) -> None:
        listings = normalize_nulls(batch_df).withColumns(
            {
                "type_bien": canonical_type(F.col("type_bien")),
                "prix_m2": rounded_unit_price(),
            }
        )
        estimator.score(listings).select(*SCORE_SCHEMA).write.parquet(
            f"{output_path}/round={key}", "overwrite"
        )

    return feed.each_round(feed.read(spark, "raw_listings"), score_batch)


def count_daily_volume(
    spark: SparkSession, feed: Feed, volume: DailyVolume
) -> StreamingQuery:
    """Update the daily totals from incoming raw listings."""
    return feed.each_round(feed.read(spark, "raw_listings"), volume.add)
