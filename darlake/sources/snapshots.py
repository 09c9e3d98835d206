"""Snapshots of cleaned listings, stored as a Parquet table partitioned by batch."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from darlake.errors import MissingInputError
from darlake.operators.cleaning import clean_listings, snapshot_order
from darlake.schema import CLEAN_LISTING_SCHEMA, RAW_LISTING_SCHEMA
from darlake.session import run_concurrently, create_local_dataframe, materialize
from darlake.sources import storage
from darlake.sources.tables import read_parquet_dirs, partition_overwrite_writer

_PARTITION = "batch_at="


def write_snapshots(
    raw: DataFrame, clean: DataFrame, root: str, clean_batches: DataFrame | None = None
) -> None:
    """Overwrite the partition of each batch in ``raw`` with its rows from ``clean``.

    A batch with no clean rows gets an empty snapshot. Other partitions are left unchanged.

    ``clean`` should already be materialized. The last sort key is the unique ``ingest_seq``, so a large
    batch or city is spread across many tasks. To avoid scanning the raw or clean listings, pass a
    DataFrame with one row per ``batch_at`` as ``raw`` or ``clean_batches``, respectively.
    """
    spark = raw.sparkSession
    clean_batches_df = clean if clean_batches is None else clean_batches
    sorted_df = clean.select(*CLEAN_LISTING_SCHEMA).orderBy(
        "batch_at", *snapshot_order(), "ingest_seq"
    )
    write = partial(partition_overwrite_writer(sorted_df, "batch_at").parquet, root)
    _, raw_batches, non_empty_batches = run_concurrently(
        spark, write, partial(_batches, raw), partial(_batches, clean_batches_df)
    )
    for batch in raw_batches - non_empty_batches:
        create_local_dataframe(spark, [], CLEAN_LISTING_SCHEMA).drop(
            "batch_at"
        ).write.parquet(_partition_path(root, batch), "overwrite")


def refresh_snapshots(raw: DataFrame, root: str) -> None:
    """Clean and write only the batches whose snapshot is missing or stale.

    Each partition directory holds a marker file named after the checksum of its raw rows.
    Overwriting the partition also removes the marker.
    """
    spark = raw.sparkSession
    checksums = (
        raw.dropna(subset="batch_at")
        .groupBy("batch_at")
        .agg(F.sum(_row_hash().cast("decimal(38,0)")))
    )
    markers = {
        batch: f"{_partition_path(root, batch)}/_from_{checksum}"
        for batch, checksum in checksums.collect()
    }
    if stale_batches := [
        batch for batch, marker in markers.items() if not storage.exists(spark, marker)
    ]:
        changed_df = raw.filter(_in_batches(stale_batches))
        write_snapshots(changed_df, materialize(clean_listings(changed_df)), root)
        for batch in stale_batches:
            storage.create_marker(spark, markers[batch])


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Read the clean listings of all batches."""
    return read_parquet_dirs(spark, CLEAN_LISTING_SCHEMA, root)


def latest_snapshot(
    spark: SparkSession, root: str, preferred: datetime | None = None
) -> DataFrame:
    """Read a single partition: the ``preferred`` batch if it exists, otherwise the latest batch."""
    partition_names = (
        name
        for name in storage.list_dir(spark, root)
        if name.startswith(_PARTITION) and name[-1].isdigit()
    )
    batches = [
        datetime.fromisoformat(unquote(name.removeprefix(_PARTITION)))
        for name in partition_names
    ]
    if not batches:
        raise MissingInputError(f"There is no clean snapshot in {root}.")
    selected_batch = preferred if preferred in batches else max(batches)
    return read_parquet_dirs(
        spark, CLEAN_LISTING_SCHEMA, _partition_path(root, selected_batch)
    ).withColumn("batch_at", _batch_literal(selected_batch))


def _batches(listings: DataFrame) -> set[datetime]:
    return {
        batch for (batch,) in listings.select("batch_at").dropna().distinct().collect()
    }


def _row_hash() -> Column:
    """Hash a raw row, including a null flag per column because Spark's hash skips nulls."""
    return F.xxhash64(*RAW_LISTING_SCHEMA, *map(F.isnull, RAW_LISTING_SCHEMA))


def _batch_literal(batch: datetime) -> Column:
    return F.lit(batch.isoformat()).cast("timestamp_ntz")


def _in_batches(batches: Sequence[datetime]) -> Column:
    return F.col("batch_at").isin(*map(_batch_literal, batches))


def _partition_path(root: str, batch: datetime) -> str:
    """Return a batch's partition path in Spark's format: escaped colons, no trailing zeros in fractional seconds."""
    timestamp = batch.isoformat(" ", "microseconds").rstrip("0").rstrip(".")
    return f"{root}/{_PARTITION}{timestamp.replace(':', '%3A')}"
