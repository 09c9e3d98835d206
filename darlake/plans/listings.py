"""Jobs that ingest, validate and clean raw listings."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darlake.operators import cleaning, novelty, profiles, quality
from darlake.operators.ordering import preview
from darlake.plans.inputs import clean_rows, resolve_output_dir
from darlake.schema import DERIVED_SCHEMA, FILE_LISTING_SCHEMA, LISTING_SCHEMA, PORTALS
from darlake.session import materialize, ensure_parallelism, stage
from darlake.sources import csv_files
from darlake.sources.reports import write_daily_reports
from darlake.sources.snapshots import read_snapshots, write_snapshots
from darlake.sources.tables import read_table

logger = logging.getLogger(__name__)


def read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all raw CSV files into the typed listing schema, regardless of their headers."""
    return csv_files.parse_typed_records(
        ensure_parallelism(read_table(spark, data_dir, "landing_files"))
    ).select(*FILE_LISTING_SCHEMA)


def write_raw_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the raw listings as CSV, one batch per portal and run, and read them back."""
    raw_dir = f"{resolve_output_dir(spark, out_dir)}/raw"
    csv_files.write_raw_batches(
        cleaning.normalize_nulls(read_table(spark, data_dir, "raw_listings")), raw_dir
    )
    return csv_files.read_raw_batches(spark, raw_dir)


def validate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing data, low row counts and low price coverage for each batch and portal."""
    return quality.validate_batches(read_table(spark, data_dir, "raw_listings"))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each raw listing column, ranked by descending count."""
    return quality.missing_profile(
        read_table(spark, data_dir, "raw_listings").select(*LISTING_SCHEMA)
    )


def extraction_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each portal's raw listings have a price, overall and by type and city."""
    return profiles.compute_extraction_yield(
        read_table(spark, data_dir, "raw_listings")
    )


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ad and city counts and the median price of all raw listings in one pass."""
    return profiles.approx_raw_profile(read_table(spark, data_dir, "raw_listings"))


def combine_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge both portals' raw listings into one cleaned, sorted snapshot per batch."""
    snapshots_dir = f"{resolve_output_dir(spark, out_dir)}/snapshots"
    write_snapshots(
        read_table(spark, data_dir, "raw_listings"),
        materialize(clean_rows(spark, data_dir)),
        snapshots_dir,
    )
    return read_snapshots(spark, snapshots_dir)


def combine_latest_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the latest CSV file from each portal into one cleaned CSV snapshot."""
    records_df = materialize(
        csv_files.parse_typed_records(
            csv_files.get_latest_files(read_table(spark, data_dir, "landing_files"))
        )
    )
    portal_counts = records_df.agg(
        *(F.count_if(F.col("file_source") == portal) for portal in PORTALS)
    ).first()
    for portal, count in zip(PORTALS, portal_counts):
        if not count:
            logger.warning(
                "The newest file of %s is missing or has no records.", portal
            )
    clean_df = cleaning.clean_listings(
        records_df, batch=(), order=("file_source", "record_no")
    )
    sorted_df = clean_df.select(*FILE_LISTING_SCHEMA, *DERIVED_SCHEMA).orderBy(
        *cleaning.snapshot_order(), "file_path", "record_no"
    )
    snapshot_df = materialize(sorted_df)
    csv_files.write_csv(
        snapshot_df, f"{resolve_output_dir(spark, out_dir)}/latest_snapshot"
    )
    return snapshot_df


def dedup_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate all raw listings by title and city, keeping the first record and an occurrence count."""
    return cleaning.deduplicate_with_counts(read_table(spark, data_dir, "raw_listings"))


def unseen_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return raw listings whose URL is not in the warehouse or an earlier batch, and save all seen URLs."""
    listings_df = read_table(spark, data_dir, "raw_listings").select(
        "ingest_seq", "batch_at", "url", "source"
    )
    merged_urls_df = novelty.merge_seen_urls(
        read_table(spark, data_dir, "fact_annonces"), listings_df
    )
    seen_urls_df = stage(
        merged_urls_df, f"{resolve_output_dir(spark, out_dir)}/seen_urls"
    )
    return novelty.filter_first_seen_listings(listings_df, seen_urls_df)


def snapshot_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten and last five cleaned listings in snapshot order."""
    preview_columns = (
        "ingest_seq",
        "source",
        "ville",
        "prix",
        "surface_m2",
        "type_bien",
        "url",
    )
    clean_df = materialize(clean_rows(spark, data_dir).select(*preview_columns))
    return preview(
        clean_df, [*cleaning.SNAPSHOT_SORT_KEY, "ingest_seq"], head=10, tail=5
    ).select("rank_no", *preview_columns)


def daily_stats_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute statistics for each cleaned batch and write each day's latest as a JSON report."""
    clean_df = materialize(
        clean_rows(spark, data_dir).select(
            "batch_at", "source", "type_bien", "ville", "prix"
        )
    )
    stats_df = materialize(profiles.compute_batch_stats(clean_df))
    write_daily_reports(stats_df, f"{resolve_output_dir(spark, out_dir)}/daily_stats")
    return stats_df
