"""The recurring production job: validate, clean and load incoming listings, retrain the model and write reports."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from darlake.models.forest_store import ForestStore
from darlake.operators.cleaning import clean_listings
from darlake.operators.features import engineer_features
from darlake.operators.profiles import compute_batch_stats
from darlake.operators.quality import validate_batches
from darlake.operators.star import Star
from darlake.schema import PORTALS, Schema
from darlake.session import run_concurrently, materialize, staging
from darlake.sources.reports import write_daily_reports
from darlake.sources.snapshots import write_snapshots
from darlake.sources.tables import read_parquet_dirs
from darlake.sources.warehouse import Warehouse, warehouse_path
from darlake.streaming.landing import Feed

logger = logging.getLogger(__name__)

RUN_LOG: Schema = {
    "batch_at": "timestamp_ntz",
    **{f"nb_{portal}": "bigint" for portal in PORTALS},
    "warnings": "int",
    **dict.fromkeys(("clean_rows", "inserted", "updated", "total_facts"), "bigint"),
}
_WARNING_COLUMNS = ("warn_missing", "warn_few_rows", "warn_few_prices")


class ProductionJob:
    """Updates all outputs under ``root`` from a stream of raw listings.

    Writes are idempotent: each is keyed by the micro-batch or by the ``batch_at`` values it contains, so
    Spark can safely replay a micro-batch after a failure. ``initial`` seeds the warehouse, and
    ``forest_options`` are passed to ``ForestStore``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        initial: Star | None = None,
        **forest_options,
    ) -> None:
        self._spark = spark
        self._root = root
        self.warehouse = Warehouse(spark, warehouse_path(root), initial)
        self.forest = ForestStore(spark, f"{root}/model", **forest_options)

    def start(self, feed: Feed) -> StreamingQuery:
        """Start the query, resuming from the feed's checkpoint. The feed must deliver complete batches."""
        return feed.each_round(feed.read(self._spark, "raw_listings"), self.process)

    def run_log(self) -> DataFrame:
        """Return one ``RUN_LOG`` row per batch processed so far."""
        return read_parquet_dirs(self._spark, RUN_LOG, f"{self._root}/run_log")

    def process(self, raw: DataFrame, key: str) -> None:
        """Process one micro-batch. Steps run independently, so a training failure does not block the load."""
        with staging(self._spark) as stage:
            raw_counts, clean = run_concurrently(
                self._spark,
                partial(self._validate, raw, key),
                partial(stage, clean_listings(raw)),
            )
            count_exprs = (
                F.count("*").alias("clean_rows"),
                F.count_distinct("url").alias("urls"),
            )
            clean_counts = materialize(clean.groupBy("batch_at").agg(*count_exprs))
            run_concurrently(
                self._spark,
                partial(self._load, raw_counts, clean_counts, clean, key),
                partial(
                    self.forest.train,
                    engineer_features(clean),
                    incremental=True,
                    key=key,
                ),
                partial(
                    write_snapshots,
                    raw_counts,
                    clean,
                    f"{self._root}/snapshots",
                    clean_batches=clean_counts,
                ),
                partial(
                    write_daily_reports,
                    compute_batch_stats(clean),
                    f"{self._root}/daily_stats",
                ),
            )

    def _validate(self, raw: DataFrame, key: str) -> DataFrame:
        """Write the data quality results, log any warnings, and return row and warning counts per batch."""
        checks = materialize(validate_batches(raw))
        checks.write.parquet(f"{self._root}/validation/round={key}", "overwrite")
        for source, *warning_counts in (
            checks.groupBy("source").agg(*map(F.count_if, _WARNING_COLUMNS)).collect()
        ):
            if any(warning_counts):
                logger.warning(
                    "Suspect batches from %s: %s",
                    source,
                    dict(zip(_WARNING_COLUMNS, warning_counts)),
                )
        return checks.groupBy("batch_at").agg(
            *(
                F.max(F.when(F.col("source") == portal, F.col("nb_annonces"))).alias(
                    f"nb_{portal}"
                )
                for portal in PORTALS
            ),
            sum(map(F.count_if, _WARNING_COLUMNS)).cast("int").alias("warnings"),
        )

    def _load(
        self, raw_counts: DataFrame, clean_counts: DataFrame, clean: DataFrame, key: str
    ) -> None:
        """Upsert the clean listings and write each batch's raw, clean and warehouse row counts to the run log."""
        prev_fact_count, new_facts = self.warehouse.insertions(
            self.warehouse.load(clean, key=key)
        )
        insert_counts = new_facts.groupBy(F.col("created_at").alias("batch_at")).agg(
            F.count("*").alias("inserted")
        )
        batch_counts = (
            raw_counts.join(clean_counts, "batch_at", "left")
            .join(insert_counts, "batch_at", "left")
            .fillna(0)
        )
        run_log_df = batch_counts.withColumns(
            {
                "updated": F.col("urls") - F.col("inserted"),
                "total_facts": prev_fact_count
                + F.sum("inserted").over(Window.orderBy("batch_at")),
            }
        )
        run_log_df.select(*RUN_LOG).write.parquet(
            f"{self._root}/run_log/round={key}", "overwrite"
        )
