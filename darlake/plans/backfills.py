"""Backfill jobs that replay a stored table through a streaming query and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darlake.models.forest_store import ForestStore
from darlake.operators import collection
from darlake.operators.profiles import compute_batch_stats
from darlake.plans.inputs import resolve_output_dir, train_from_scratch
from darlake.schema import FILE_LISTING_SCHEMA, PAGE_LISTING_SCHEMA, PORTALS
from darlake.session import materialize
from darlake.sources.snapshots import read_snapshots
from darlake.sources.tables import read_parquet_dirs, read_table
from darlake.sources.warehouse import Warehouse, read_star, warehouse_path
from darlake.streaming import jobs
from darlake.streaming.collector import Collector
from darlake.streaming.landing import Feed, replay_history
from darlake.streaming.production import ProductionJob
from darlake.streaming.volume import DailyVolume

# Each training round adds 100 trees, so replays that train use fewer, larger deliveries.
TRAINING_DELIVERIES = 2


def scheduled_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the production job over historical raw listings and return its run log, one row per batch."""
    root = resolve_output_dir(spark, out_dir)
    job = ProductionJob(spark, root, read_star(spark, data_dir))
    replay_history(
        read_table(spark, data_dir, "raw_listings"),
        "batch_at",
        f"{root}/replay",
        job.start,
        TRAINING_DELIVERIES,
    )
    return job.run_log()


def collect_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    one_round: bool = False,
    **forest_options,
) -> DataFrame:
    """Collect listings from stored pages, run the production job on each round, and report on all rounds to date.

    Processes all remaining rounds, or only the next one if ``one_round`` is set. Resumes from the saved
    cursors and finishes processing any data collected by an interrupted run.
    """
    root = resolve_output_dir(spark, out_dir)
    collector = Collector(spark, f"{root}/collected")
    feed = Feed(f"{root}/landing", f"{root}/checkpoint", None)
    collector.collect(
        data_dir, collection.walk_one_round if one_round else collection.walk_to_end
    )
    collector.land(feed.landing)
    job = ProductionJob(spark, root, read_star(spark, data_dir), **forest_options)
    job.start(feed).awaitTermination()

    cursor_columns = {
        portal: portal.replace("portal", "next_page") for portal in PORTALS
    }
    rounds = (
        collector.rounds()
        .groupBy("round_no", "batch_at")
        .pivot("source", list(PORTALS))
        .max("next_page")
    )
    # Each round's snapshot is a separate small file and the statistics take several passes, so materialize to read once.
    clean = read_snapshots(spark, f"{root}/snapshots").select(
        "batch_at", "source", "type_bien", "ville", "prix"
    )
    price_stats = compute_batch_stats(materialize(clean)).select(
        "batch_at", "prix_moyen", "prix_median"
    )
    report = (
        rounds.withColumnsRenamed(cursor_columns)
        .join(job.run_log(), "batch_at")
        .join(price_stats, "batch_at", "left")
    )
    return report.drop("batch_at")


def stream_ingest_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest each raw CSV file exactly once as it lands, and return per-file totals."""
    root = f"{resolve_output_dir(spark, out_dir)}/ingested"
    files = read_table(spark, data_dir, "landing_files")
    replay_history(
        files,
        "written_at",
        f"{root}/replay",
        lambda feed: jobs.ingest_files(spark, feed, f"{root}/listings"),
    )
    per_file = read_parquet_dirs(
        spark, FILE_LISTING_SCHEMA, f"{root}/listings"
    ).groupBy("file_path")
    return per_file.agg(
        F.count("*").alias("nb_annonces"),
        F.count("prix").alias("avec_prix"),
        F.sum("prix").alias("prix_total"),
        F.count_distinct("url").alias("nb_urls"),
    )


def stream_extract_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract listings from both portals' pages as they arrive, and return the listing table."""
    root = f"{resolve_output_dir(spark, out_dir)}/page_stream"
    pages = read_table(spark, data_dir, "detail_pages")
    replay_history(
        pages,
        "fetched_at",
        f"{root}/replay",
        lambda feed: jobs.extract_pages(spark, feed, f"{root}/listings"),
    )
    return read_parquet_dirs(spark, PAGE_LISTING_SCHEMA, f"{root}/listings")


def stream_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the stream of raw listings into the warehouse and return the final fact rows."""
    root = f"{resolve_output_dir(spark, out_dir)}/upserted"
    warehouse = Warehouse(spark, warehouse_path(root), read_star(spark, data_dir))
    raw = read_table(spark, data_dir, "raw_listings")
    replay_history(
        raw,
        "batch_at",
        f"{root}/replay",
        lambda feed: jobs.upsert_listings(spark, feed, warehouse),
    )
    listings = warehouse.read().listings().withColumnRenamed("source", "site_source")
    return listings.select(
        "url",
        "titre",
        "prix",
        "surface_m2",
        "ville",
        "type_bien",
        "site_source",
        "created_at",
        "updated_at",
    )


def stream_retrain(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally train the random forest on the stream of raw listings and return per-round metrics."""
    root = f"{resolve_output_dir(spark, out_dir)}/retrained"
    store = ForestStore(spark, f"{root}/model")
    raw = read_table(spark, data_dir, "raw_listings")
    replay_history(
        raw,
        "batch_at",
        f"{root}/replay",
        lambda feed: jobs.retrain_forest(spark, feed, store),
        TRAINING_DELIVERIES,
    )
    rounds = store.reports().withColumn("round_no", F.col("run_id").cast("int"))
    result_columns = ("run_mode", "trained", "fitted_rows", "n_trees", "r2_score")
    return rounds.select(
        "round_no", "first_batch", "last_batch", "input_rows", *result_columns
    )


def stream_score(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the random forest, then predict a price for each raw listing as it arrives."""
    root = f"{resolve_output_dir(spark, out_dir)}/scored"
    store = ForestStore(spark, f"{root}/model")
    train_from_scratch(spark, data_dir, store, key="backfill")
    estimator = store.load()
    raw = read_table(spark, data_dir, "raw_listings")
    scores_path = f"{root}/scores"
    replay_history(
        raw,
        "batch_at",
        f"{root}/replay",
        lambda feed: jobs.score_listings(spark, feed, estimator, scores_path),
    )
    return read_parquet_dirs(spark, jobs.SCORE_SCHEMA, scores_path)


def stream_daily_volume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate daily volume and mean price per portal, including late-arriving rows."""
    root = f"{resolve_output_dir(spark, out_dir)}/daily_volume"
    volume = DailyVolume(spark, root)
    raw = read_table(spark, data_dir, "raw_listings")
    replay_history(
        raw,
        "batch_at",
        f"{root}/replay",
        lambda feed: jobs.count_daily_volume(spark, feed, volume),
    )
    return volume.totals()
