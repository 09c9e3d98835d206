"""Helpers for reading corpus tables, hashing text and building document join keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from darlake.errors import MissingInputError
from darlake.session import ensure_parallelism, stage
from darlake.sources import storage
from darlake.sources.tables import table_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its full stored schema, so that filters can pass extra columns through."""
    path = table_path(data_dir, name)
    if not storage.exists(spark, path):
        raise MissingInputError(f"The table {path} does not exist.")
    return spark.read.parquet(path)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def digest(text: Column) -> Column:
    """Return a 128-bit hash of ``text``. A 64-bit hash would collide across the lines of a large corpus."""
    return F.unhex(F.md5(text))


def with_join_key(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, a non-null ``text``, a join ``key`` and the original ``row`` as a struct.

    IDs may be null or duplicated, so the key includes a text hash: rows share a key only if both match.
    Nesting the input columns in ``row`` avoids name collisions with intermediate columns, and Spark
    prunes the struct when it is unused.
    """
    key = F.struct("doc_id", F.xxhash64(text_or_empty()).alias("variant"))
    return ensure_parallelism(docs).select(
        "doc_id",
        text_or_empty().alias("text"),
        key.alias("key"),
        F.struct("*").alias("row"),
    )


def materialize_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and have Spark delete its upstream shuffle files immediately.

    The files are no longer needed, but would otherwise occupy executor disk until garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
