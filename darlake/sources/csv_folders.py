"""Read a directory of CSV files of any size as a ``landing_files`` table.

A large file is split into several rows, or *parts*, each holding the header and complete records. Its lines
are read in parallel and grouped into *chunks*, and a chunk that ends inside a quoted field is merged with
the next. Two flags per chunk identify these cases, so no task has to load the entire file.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from darlake.operators.joins import lookup_join
from darlake.schema import TABLE_SCHEMAS
from darlake.session import stage
from darlake.sources.csv_files import RECORD_PATTERN

WHOLE_FILE_BYTES = 32 << 20
LINES_PER_CHUNK = 10_000

# Matches lines with no unclosed quoted field. As in RECORD_PATTERN, only a leading quote opens a field.
_CLOSED_FIELDS_PATTERN = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,\r\n]*+[,\r\n])*+\z'


def read_landing_folder(
    spark: SparkSession,
    root: str,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    lines_per_piece: int = LINES_PER_CHUNK,
) -> DataFrame:
    """Read the CSV files under ``root``, skipping zero-byte files.

    The source comes from the parent directory name, such as ``portal_a`` or ``portal=portal_a``. A file larger
    than ``whole_file_bytes`` is split on line feeds and read as if it had a trailing one. Its parts share the
    same path, and ``records_before`` gives each part's record offset.
    """
    file_size = F.col("_metadata.file_size")
    small_files = _scan_files(
        spark,
        root,
        "binaryFile",
        file_size <= whole_file_bytes,
        csv_text=F.col("content").cast("string"),
    )
    files = small_files.withColumn("records_before", F.lit(0).cast("bigint"))
    line = F.concat("value", F.lit("\n"))
    split_offset = F.col("_metadata.file_block_start")
    lines = _scan_files(
        spark, root, "text", file_size > whole_file_bytes, text=line, split=split_offset
    )
    if not lines.isEmpty():
        parts = stage(
            _merge_chunks_into_parts(stage(_chunk_lines(lines, lines_per_piece)))
        )
        files = files.unionByName(_with_headers(parts))
    source = F.regexp_extract("file_path", "([^/=]*)/[^/]*$", 1)
    return files.withColumn("source", source).select(*TABLE_SCHEMAS["landing_files"])


def _scan_files(
    spark: SparkSession,
    root: str,
    file_format: str,
    predicate: Column,
    **columns: Column,
) -> DataFrame:
    """Select columns from files matching ``predicate``. A metadata predicate prunes files before they are opened."""
    files = spark.read.load(
        root,
        file_format,
        pathGlobFilter="*.csv",
        recursiveFileLookup=True,
        lineSep="\n",
    )
    return files.filter(predicate).select(
        F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias(
            "file_path"
        ),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("written_at"),
        *(column.alias(name) for name, column in columns.items()),
    )


def _concat_text_by(order_col: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, "text")))["text"], ""
    ).alias("text")


def _chunk_lines(lines: DataFrame, lines_per_piece: int) -> DataFrame:
    """Group lines into chunks. Boundaries are jittered so records with a fixed line count do not span all of them."""
    bucket = F.expr(f"number div {lines_per_piece}")
    offset = F.col("number") % lines_per_piece
    is_past_boundary = offset >= F.pmod(F.xxhash64(bucket), F.lit(lines_per_piece))
    chunk_id = F.struct(
        "split", (bucket + is_past_boundary.cast("int")).alias("nth")
    ).alias("piece")
    numbered_lines = lines.withColumn("number", F.monotonically_increasing_id())
    return numbered_lines.groupBy("file_path", "written_at", chunk_id).agg(
        _concat_text_by("number")
    )


def _merge_chunks_into_parts(chunks: DataFrame) -> DataFrame:
    """Merge consecutive chunks into parts that end on record boundaries.

    Each chunk either sets the quote state (open or closed) regardless of earlier chunks, toggles it, or
    preserves it. The state after a chunk is the last state that was set, with all later toggles applied.
    """
    file_window = Window.partitionBy("file_path").orderBy("piece")
    opens, stays_open = (
        ~F.concat(F.lit(prefix), "text").rlike(_CLOSED_FIELDS_PATTERN)
        for prefix in ("", '"')
    )
    known_state = F.when(
        F.col("opens") == F.col("stays_open"),
        F.col("opens").cast("int") + F.col("flips"),
    )
    part_assignments = (
        chunks.select(
            "file_path", "piece", opens.alias("opens"), stays_open.alias("stays_open")
        )
        .withColumn(
            "flips", F.count_if(F.col("opens") & ~F.col("stays_open")).over(file_window)
        )
        .withColumn(
            "state",
            F.zeroifnull(F.last(known_state, ignorenulls=True).over(file_window))
            + F.col("flips"),
        )
        .withColumn("closed", F.col("state") % 2 == 0)
        .withColumn(
            "part",
            F.count_if("closed").over(
                file_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select("file_path", "piece", "part")
    )
    with_part = lookup_join(chunks, stage(part_assignments), ["file_path", "piece"])
    return with_part.groupBy("file_path", "written_at", "part").agg(
        _concat_text_by("piece")
    )


def _with_headers(parts: DataFrame) -> DataFrame:
    """Prepend each file's header to its later parts and add the count of preceding records."""
    preceding_window = (
        Window.partitionBy("file_path")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    header = F.first(
        F.regexp_substr("text", F.lit(RECORD_PATTERN)), ignorenulls=True
    ).over(preceding_window)
    offset = F.greatest(
        F.sum(F.regexp_count("text", F.lit(RECORD_PATTERN))).over(preceding_window) - 1,
        F.lit(0),
    )
    part_metadata = stage(
        parts.select(
            "file_path", "part", header.alias("header"), offset.alias("records_before")
        )
    )
    with_metadata = lookup_join(parts, part_metadata, ["file_path", "part"])
    csv_text = F.concat_ws("\n", "header", "text")
    return with_metadata.select(
        "file_path", "written_at", csv_text.alias("csv_text"), "records_before"
    )
