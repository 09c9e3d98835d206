"""Raw CSV I/O: parse landing files with varying headers, and read and write raw batches losslessly."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from darlake.functions.numbers import parse_decimal
from darlake.functions.predicates import MAX_PUSHDOWN_VALUES, isin_pushdown
from darlake.functions.text import parse_iso_date
from darlake.operators.cleaning import MISSING_COLUMN_DEFAULTS
from darlake.operators.joins import lookup_join
from darlake.operators.ordering import keep_first
from darlake.schema import (
    AMENITY_FLAGS,
    LISTING_SCHEMA,
    RAW_LISTING_SCHEMA,
    Schema,
    to_ddl,
)
from darlake.session import create_local_dataframe, materialize
from darlake.sources import storage
from darlake.sources.tables import partition_overwrite_writer

# Field values that are parsed as null.
NULL_TOKENS = ("", "N/A", "n/a", "NA", "NaN", "nan", "None", "NULL", "null")

# RFC 4180 fields and records. Possessive quantifiers prevent backtracking, so matching takes linear time.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+[^,\r\n]*+'
RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

# By default Spark trims values and escapes with a backslash, both of which are lossy.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "quoteAll": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return all parts of the most recently written file for each source.

    Paths are selected without reading file content. With only one path per source, they can normally be
    pushed down as a scan filter. Above ``MAX_PUSHDOWN_VALUES`` sources, a semi join is used instead.
    """
    latest_files = keep_first(
        files, ["source"], [F.desc("written_at"), F.desc("file_path")]
    )
    paths = materialize(latest_files.select("file_path"))
    if paths.count() > MAX_PUSHDOWN_VALUES:
        return lookup_join(files, paths, ["file_path"], "left_semi")
    return files.filter(
        isin_pushdown(F.col("file_path"), [path for (path,) in paths.collect()])
    )


def parse_text_records(files: DataFrame, columns: Mapping[str, object]) -> DataFrame:
    """Parse ``csv_text`` into one row of string fields per record, matched to ``columns`` by header name.

    ``columns`` maps each name to the default used when a file's header lacks it. The output includes
    ``file_path``, ``file_source``, ``written_at`` and ``record_no``, the 1-based position within the file.
    For multi-part files, ``record_no`` is offset by each part's ``records_before``.
    """
    text = F.regexp_replace("csv_text", "\\A\ufeff", "")
    with_lines = files.withColumn(
        "lines", F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)
    )
    with_header = with_lines.withColumn("header", _split_fields(F.get("lines", 0)))
    positions = F.array(*(F.array_position("header", name) - 1 for name in columns))
    with_positions = with_header.withColumn("places", positions.cast("array<int>"))
    records = with_positions.select(
        "*", F.posexplode_outer("lines").alias("record_no", "line")
    )

    def get_field(index: int, default: object) -> Column:
        position = F.col("places")[index]
        return F.when(position >= 0, F.get("fields", position)).otherwise(
            F.lit(default).cast("string")
        )

    field_values = F.transform(
        _split_fields(F.col("line")),
        lambda value: F.when(~value.isin(*NULL_TOKENS), value),
    )
    return (
        records.filter(F.col("record_no") > 0)
        .withColumn("fields", field_values)
        .select(
            "file_path",
            F.col("source").alias("file_source"),
            "written_at",
            (F.zeroifnull("records_before") + F.col("record_no")).alias("record_no"),
            *(
                get_field(index, default).alias(name)
                for index, (name, default) in enumerate(columns.items())
            ),
        )
    )


def parse_typed_records(files: DataFrame) -> DataFrame:
    """Parse the records of all files into the listing schema. Values that cannot be cast become null."""
    numeric_columns = {
        name: parse_decimal(F.col(name), signed=True).try_cast(LISTING_SCHEMA[name])
        for name in ("prix", "surface_m2", *AMENITY_FLAGS)
    }
    return parse_text_records(files, MISSING_COLUMN_DEFAULTS).withColumns(
        {**numeric_columns, "date_scraping": parse_iso_date(F.col("date_scraping"))}
    )


def write_csv(frame: DataFrame, path: str, *partition_by: str) -> None:
    """Write UTF-8 CSV with a header. All values except empty strings round-trip through ``read_csv``."""
    frame.write.mode("overwrite").partitionBy(*partition_by).options(
        **_LOSSLESS_CSV_OPTIONS
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read CSV written by this module, or return an empty DataFrame if the path does not exist."""
    if not storage.exists(spark, path):
        return create_local_dataframe(spark, [], schema)
    return (
        spark.read.schema(to_ddl(schema))
        .options(mode="FAILFAST", **_LOSSLESS_CSV_OPTIONS)
        .csv(path)
        .select(*schema)
    )


def write_raw_batches(
    listings: DataFrame, root: str, records_per_file: int = 100_000
) -> None:
    """Write raw listings as CSV under ``source=.../batch_at=...``, overwriting only the affected partitions.

    Multi-line CSV is not splittable on read, so large batches are spread across multiple files and tasks.
    """
    chunked = listings.select(
        *RAW_LISTING_SCHEMA,
        F.floor(F.col("ingest_seq") / records_per_file).alias("stretch"),
    )
    rebalanced = chunked.hint("rebalance", "source", "batch_at", "stretch").drop(
        "stretch"
    )
    writer = partition_overwrite_writer(rebalanced, "source", "batch_at")
    writer.options(maxRecordsPerFile=records_per_file, **_LOSSLESS_CSV_OPTIONS).csv(
        root
    )


def read_raw_batches(spark: SparkSession, root: str) -> DataFrame:
    """Read all batches written by ``write_raw_batches``."""
    return read_csv(spark, root, RAW_LISTING_SCHEMA)


def _split_fields(line: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = F.regexp_replace(F.substr(field, F.lit(2)), '"("?)', "$1")
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    return F.transform(
        F.regexp_extract_all(
            F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
        ),
        unquote,
    )
