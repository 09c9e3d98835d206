"""Stream from a landing directory, or backfill one from a stored table.

Producers publish each delivery as a fully written subdirectory of Parquet files. Each micro-batch
reads every delivery published since the previous one, so it never sees a partial batch.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from darlake.schema import TABLE_SCHEMAS, to_ddl
from darlake.session import ensure_parallelism
from darlake.sources import storage

INTERVAL = "15 minutes"


@dataclass(frozen=True)
class Feed:
    """A file stream's landing directory, checkpoint location and trigger interval.

    With ``interval=None``, the query processes all available data and stops. Micro-batches never overlap.
    """

    landing: str
    checkpoint: str
    interval: str | None = INTERVAL

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Stream the landing directory with the declared schema of ``table``, regardless of file age."""
        reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table]))
        return reader.options(recursiveFileLookup=True, maxFileAge="36500d").parquet(
            self.landing
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a stream writer configured with this feed's checkpoint and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream.writeStream.option("checkpointLocation", self.checkpoint).trigger(
            **trigger
        )

    def each_round(
        self, stream: DataFrame, process: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Start a query that calls ``process(batch_df, key)`` for each micro-batch.

        ``key`` is an idempotency key: it stays the same when a micro-batch is replayed after a failure.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            process(batch_df, f"{query_id}-{batch_id}")

        return self.writer(stream).foreachBatch(process_batch).start()


def replay_history(
    history: DataFrame,
    time_column: str,
    work_dir: str,
    start_query: Callable[[Feed], StreamingQuery],
    num_deliveries: int = 3,
) -> None:
    """Backfill a stream with all rows of a stored table, unchanged and in chronological order.

    The table is split into deliveries at timestamp boundaries, so no batch is split. The query starts
    for each delivery and stops after processing it, as it would under a scheduler. Progress is stored
    in ``work_dir``, so an interrupted replay resumes where it stopped.
    """
    spark = history.sparkSession
    pending_dir = f"{work_dir}/pending"
    feed = Feed(f"{work_dir}/landing", f"{work_dir}/checkpoint", interval=None)
    if storage.exists(spark, feed.landing):
        start_query(feed).awaitTermination()
    else:
        quantiles = [i / num_deliveries for i in range(1, num_deliveries + 1)]
        upper_bounds = (
            history.select(time_column)
            .distinct()
            .agg(F.percentile_approx(time_column, quantiles))
            .scalar()
        )
        delivery_col = F.size(
            F.filter("ends", lambda bound: bound < F.col(time_column))
        )
        deliveries_df = (
            ensure_parallelism(history)
            .withColumn("ends", upper_bounds)
            .withColumn("delivery", delivery_col)
            .drop("ends")
        )
        deliveries_df.write.parquet(pending_dir, "overwrite", partitionBy="delivery")
        storage.make_dirs(spark, feed.landing)

    for delivery_id in range(num_deliveries):
        if storage.exists(spark, f"{pending_dir}/delivery={delivery_id}"):
            storage.publish_dir(
                spark,
                f"{pending_dir}/delivery={delivery_id}",
                f"{feed.landing}/delivery-{delivery_id}",
            )
            start_query(feed).awaitTermination()
