"""Read and write reports as UTF-8 JSON Lines, preserving null fields."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darlake.schema import Schema, to_ddl
from darlake.session import create_local_dataframe
from darlake.sources.tables import partition_overwrite_writer

_OPTIONS = {
    "ignoreNullFields": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_reports(reports: DataFrame, path: str) -> None:
    """Write each row as a JSON document, overwriting any existing reports at ``path``."""
    reports.write.mode("overwrite").options(**_OPTIONS).json(path)


def read_reports(
    spark: SparkSession, path: str | list[str], schema: Schema
) -> DataFrame:
    """Read JSON reports, failing on any document that does not match the schema."""
    return (
        spark.read.schema(to_ddl(schema))
        .options(mode="FAILFAST", **_OPTIONS)
        .json(path)
        .select(*schema)
    )


def write_report(
    spark: SparkSession, report: Mapping[str, Any], schema: Schema, path: str
) -> None:
    """Write a single JSON report."""
    write_reports(create_local_dataframe(spark, [report], schema), path)


def read_report(spark: SparkSession, path: str, schema: Schema) -> dict[str, Any]:
    """Read a single report written by ``write_report``."""
    return read_reports(spark, path, schema).first().asDict(recursive=True)


def write_daily_reports(batch_stats: DataFrame, root: str) -> None:
    """Write the statistics of each day's last batch under ``day=...``, overwriting that day's partition."""
    latest_stats = batch_stats.filter("is_day_report").drop("is_day_report")
    daily_reports = latest_stats.withColumn("day", F.col("batch_at").cast("date"))
    partition_overwrite_writer(daily_reports, "day").options(**_OPTIONS).json(root)
