"""Jobs that extract links, listings and individual fields from stored web pages and run collection rounds."""

from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darlake.functions.predicates import all_not_null
from darlake.layouts import LAYOUT_A, LAYOUT_B, Layout
from darlake.operators import collection, extraction
from darlake.plans.inputs import resolve_output_dir
from darlake.schema import AMENITY_FLAGS, PAGE_LISTING_SCHEMA
from darlake.session import ensure_parallelism
from darlake.sources.tables import read_parquet_dirs, read_table
from darlake.streaming.collector import Collector


def harvest_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct absolute ad URLs from each stored result page, in page order."""
    pages_df = extraction.with_ad_links(
        ensure_parallelism(read_table(spark, data_dir, "result_pages"))
    )
    return extraction.explode_links(pages_df).select(
        "fetch_id", "link_no", "link", "source", "page_num"
    )


def extract_listings_a(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, key: str = ""
) -> DataFrame:
    """Extract raw listings from portal A's stored ad pages and write them as a batch for that portal."""
    return _extract_batch(spark, data_dir, LAYOUT_A, out_dir, key)


def extract_listings_b(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, key: str = ""
) -> DataFrame:
    """Extract raw listings from portal B's stored ad pages and write them as a batch for that portal."""
    return _extract_batch(spark, data_dir, LAYOUT_B, out_dir, key)


def jsonld_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON-LD block count and JSON-LD price for each portal A page."""
    texts_df = extraction.extract_page_texts(
        _read_ad_pages(spark, data_dir), ["jsonld_blocks"], [LAYOUT_A]
    )
    price = extraction.jsonld_price(LAYOUT_A)
    return texts_df.select(
        "page_id", F.size("jsonld_blocks").alias("nb_blocks"), price.alias("prix")
    )


def price_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portal A page's price and the fallback strategy used, to help detect layout changes."""
    texts_df = extraction.extract_page_texts(
        _read_ad_pages(spark, data_dir), extraction.PRICE_TEXTS, [LAYOUT_A]
    )
    return extraction.with_price(texts_df, [LAYOUT_A]).select(
        "page_id", "prix", "strategy"
    )


def page_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each ad page's location text and parse the city from it."""
    texts_df = extraction.extract_page_texts(
        _read_ad_pages(spark, data_dir), extraction.CITY_TEXTS
    )
    return extraction.with_city(texts_df).select(
        "page_id", "source", "location", "ville"
    )


def page_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each ad page's feature boxes and chips into label-value rows."""
    texts_df = extraction.extract_page_texts(
        _read_ad_pages(spark, data_dir), extraction.ATTRIBUTE_TEXTS
    )
    attributes_df = extraction.with_attributes(texts_df).select(
        "page_id", F.explode_outer("attributes").alias("label", "value")
    )
    return attributes_df.filter(all_not_null("label"))


def page_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ad page's property type and flag its amenities from keywords."""
    texts_df = extraction.extract_page_texts(
        _read_ad_pages(spark, data_dir), extraction.KEYWORD_TEXTS
    )
    return extraction.with_keywords(texts_df).select(
        "page_id", "type_bien", *AMENITY_FLAGS
    )


def collect_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Collect each portal's next 20 listings, write them as CSV and advance its cursor.

    Rerunning with the same ``out_dir`` resumes from the saved cursors.
    """
    crawl_df = _run_collector(spark, data_dir, out_dir, collection.walk_one_round)
    cursors_df = collection.summarize_rounds(crawl_df).select("source", "next_page")
    collected_df = collection.get_collected_listings(crawl_df).join(
        cursors_df, "source"
    )
    return collected_df.select(
        "source", "listing_no", "page_num", "url", "titre", "ville", "prix", "next_page"
    )


def collect_until_end(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill all remaining pages in a single run and summarize each collection round."""
    return collection.summarize_rounds(
        _run_collector(spark, data_dir, out_dir, collection.walk_to_end)
    )


def _read_ad_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "detail_pages"))


def _extract_batch(
    spark: SparkSession, data_dir: str, layout: Layout, out_dir: str | None, key: str
) -> DataFrame:
    """Extract and write one batch. If ``key`` is empty, derive it from the page IDs so retries overwrite the batch."""
    if not key:
        pages_df = read_table(spark, data_dir, "detail_pages").filter(
            F.col("source") == layout.source
        )
        key = "-".join(
            map(
                str,
                pages_df.agg(F.min("page_id"), F.max("page_id"), F.count("*")).first(),
            )
        )
    batch_dir = f"{resolve_output_dir(spark, out_dir)}/extracted/batch={layout.source}-{quote(key, safe='')}"
    listings_df = extraction.extract_listings(_read_ad_pages(spark, data_dir), [layout])
    listings_df.write.parquet(batch_dir, "overwrite", partitionBy="source")
    return read_parquet_dirs(spark, PAGE_LISTING_SCHEMA, batch_dir)


def _run_collector(
    spark: SparkSession, data_dir: str, out_dir: str | None, walk_pages: Callable
) -> DataFrame:
    return Collector(spark, f"{resolve_output_dir(spark, out_dir)}/collected").collect(
        data_dir, walk_pages
    )
