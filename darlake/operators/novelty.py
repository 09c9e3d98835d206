"""Detection of new listings for incremental jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darlake.functions.predicates import all_not_null
from darlake.operators.joins import lookup_join


def merge_seen_urls(seen_urls: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each distinct URL with its earliest batch; ``first_batch`` is null for URLs in ``seen_urls``."""
    all_urls = listings.select("url", "batch_at").unionByName(
        seen_urls.select("url"), allowMissingColumns=True
    )
    first_batch = F.when(F.every(F.col("batch_at").isNotNull()), F.min("batch_at"))
    return all_urls.groupBy("url").agg(first_batch.alias("first_batch"))


def filter_first_seen_listings(
    listings: DataFrame, merged_urls: DataFrame
) -> DataFrame:
    """Return distinct listings from each new URL's first batch. ``merged_urls`` should be materialized."""
    new_urls = merged_urls.select("url", F.col("first_batch").alias("batch_at")).filter(
        all_not_null("batch_at")
    )
    return lookup_join(listings.distinct(), new_urls, new_urls.columns).select(
        *listings.columns
    )
