"""Parquet table I/O. Reads always use an explicit schema to avoid a schema inference job."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from darlake.errors import MissingInputError
from darlake.schema import TABLE_SCHEMAS, Schema, to_ddl
from darlake.session import create_local_dataframe
from darlake.sources import storage


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in ``schema.TABLE_SCHEMAS``."""
    path = table_path(data_dir, name)
    if not storage.exists(spark, path):
        raise MissingInputError(f"The table {path} does not exist.")
    return (
        spark.read.schema(to_ddl(TABLE_SCHEMAS[name]))
        .parquet(path)
        .select(*TABLE_SCHEMAS[name])
    )


def read_parquet_dirs(spark: SparkSession, schema: Schema, *paths: str) -> DataFrame:
    """Read Parquet directories, skipping missing ones. Return an empty DataFrame if none exist."""
    existing_paths = [path for path in paths if storage.exists(spark, path)]
    if not existing_paths:
        return create_local_dataframe(spark, [], schema)
    return spark.read.schema(to_ddl(schema)).parquet(*existing_paths).select(*schema)


def partition_overwrite_writer(df: DataFrame, *columns: str) -> DataFrameWriter:
    """Return a writer that uses dynamic partition overwrite to replace only the partitions present in ``df``."""
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
    )
