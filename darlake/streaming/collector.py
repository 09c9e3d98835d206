"""Incremental listing collection with persisted cursors, and publishing of the results to the production job."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darlake.operators import collection
from darlake.schema import (
    LISTING_SCHEMA,
    PORTALS,
    RAW_LISTING_SCHEMA,
    TABLE_SCHEMAS,
    Schema,
)
from darlake.session import run_concurrently, materialize
from darlake.sources import storage
from darlake.sources.commits import CommitLog, CommitScope
from darlake.sources.csv_files import write_csv
from darlake.sources.tables import read_parquet_dirs, read_table

# One row per portal and crawl round. Round numbers continue across runs, and each round is one batch.
ROUND_SCHEMA: Schema = {
    "round_no": "bigint",
    "batch_at": "timestamp_ntz",
    "source": "string",
    "next_page": "bigint",
}


class Collector:
    """Crawls stored pages. Each run atomically commits its listings and updated cursors under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._log = CommitLog(spark, root)

    def collect(
        self, data_dir: str, crawl_pages: Callable[..., DataFrame]
    ) -> DataFrame:
        """Run a crawl function from ``operators.collection``, starting at the latest cursors, and return its result."""
        spark, history = self._spark, self._log.read()
        run_id = history.next_number()
        prev_run_ids = history.live()[-1:]
        if prev_run_ids:
            cursors = self._read(
                "cursors", TABLE_SCHEMAS["crawl_cursors"], prev_run_ids
            )
        else:
            cursors = read_table(spark, data_dir, "crawl_cursors")
        result_pages, detail_pages = (
            read_table(spark, data_dir, name)
            for name in ("result_pages", "detail_pages")
        )
        crawled_pages = materialize(
            crawl_pages(result_pages, detail_pages, collection.get_start_pages(cursors))
        )
        if crawled_pages.isEmpty():
            return crawled_pages

        batched_pages = self._with_batches(crawled_pages, result_pages, prev_run_ids)
        rounds = batched_pages.groupBy("round_no", "batch_at", "source").agg(
            (F.max("page_num") + 1).alias("next_page")
        )
        listings = collection.get_collected_listings(crawled_pages).select(
            *LISTING_SCHEMA, F.col("source").alias("portal")
        )
        tables = {
            "cursors": collection.advance_cursors(cursors, crawled_pages),
            "rounds": rounds,
            "delivery": _to_raw_listings(batched_pages),
        }
        writes = (
            partial(df.write.parquet, self._folder(run_id, name), "overwrite")
            for name, df in tables.items()
        )
        run_concurrently(
            spark,
            partial(write_csv, listings, self._folder(run_id, "listings"), "portal"),
            *writes,
        )
        self._log.commit(run_id, CommitScope.CHANGES)
        return crawled_pages

    def land(self, landing_dir: str) -> None:
        """Move each committed run's raw listings to the landing directory, skipping runs already published."""
        storage.make_dirs(self._spark, landing_dir)
        for run_id in self._log.read().live():
            if storage.exists(
                self._spark, delivery_dir := self._folder(run_id, "delivery")
            ):
                storage.publish_dir(
                    self._spark, delivery_dir, f"{landing_dir}/collected-{run_id:06d}"
                )

    def rounds(self) -> DataFrame:
        """Return the ``ROUND_SCHEMA`` rows of all committed runs."""
        return self._read("rounds", ROUND_SCHEMA, self._log.read().live())

    def _with_batches(
        self, crawled_pages: DataFrame, result_pages: DataFrame, prev_run_ids: list[int]
    ) -> DataFrame:
        """Continue the previous run's round numbering and assign each round a batch timestamp.

        Timestamps are one second apart and start after both the last batch and the latest fetch.
        """
        last_round, last_batch = (
            self._read("rounds", ROUND_SCHEMA, prev_run_ids)
            .agg(F.max("round_no"), F.max("batch_at"))
            .first()
        )
        (last_fetch,) = result_pages.agg(F.max("fetched_at")).first()
        start_time = max(
            (ts.isoformat() for ts in (last_batch, last_fetch) if ts),
            default="1970-01-01",
        )
        batch_at = F.timestamp_add(
            "SECOND", "round_no", F.lit(start_time).cast("timestamp_ntz")
        )
        return crawled_pages.withColumns(
            {"batch_at": batch_at, "round_no": F.col("round_no") + (last_round or 0)}
        )

    def _read(self, table: str, schema: Schema, run_ids: list[int]) -> DataFrame:
        return read_parquet_dirs(
            self._spark, schema, *(self._folder(run_id, table) for run_id in run_ids)
        )

    def _folder(self, run_id: int, table: str) -> str:
        return f"{self._root}/run-{run_id:06d}/{table}"


def _to_raw_listings(batched_pages: DataFrame) -> DataFrame:
    """Explode crawled pages into raw listings.

    A round with no listings gets a placeholder row, so its batch is still validated and logged.
    """
    listings = batched_pages.select(
        "round_no", "batch_at", "in_hand", F.posexplode("listings")
    ).select("*", "col.*")
    portal_index = F.array_position(F.lit(list(PORTALS)), F.col("source"))
    ingest_seq = (
        (F.col("round_no") * len(PORTALS) + portal_index) * collection.QUOTA
        + F.col("in_hand")
        + F.col("pos")
    )
    empty_batches = (
        batched_pages.groupBy("batch_at")
        .agg(F.max(F.size("listings")).alias("most"))
        .filter("most = 0")
        .drop("most")
    )
    return (
        listings.withColumn("ingest_seq", ingest_seq)
        .select(*RAW_LISTING_SCHEMA)
        .unionByName(empty_batches, allowMissingColumns=True)
    )
