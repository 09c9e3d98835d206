"""Detect evaluation benchmark contamination in a corpus by matching word n-grams.

The benchmark is split into size-limited blocks. For each block, a task writes a Wu-Manber index to
shared storage. Scan tasks load the indexes, so the corpus is scanned in place, once per block.
"""

import uuid
from functools import reduce
from itertools import accumulate
from pathlib import PurePosixPath
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from darlake.llm.arrays import parent_indices, concat_ranges
from darlake.llm.batches import to_list_array, make_text_udf
from darlake.llm.corpus import with_join_key, text_or_empty
from darlake.llm.words import WordBuffer
from darlake.llm.wu_manber import PatternSet
from darlake.session import create_local_dataframe, scratch_folder, stage
from darlake.sources import storage

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20

# An index is many times larger than its block, so it is stored in chunks to limit row size.
_CHUNK_BYTES = 1 << 18
_CHUNK_SCHEMA = "chunk bigint, data binary"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return doc_id, n_words, n_hit, matched word ``spans`` and sorted ``item_ids`` for each row of ``docs``.

    Each ``benchmark`` item (item_id, text) contributes its n-grams of ``ngram_size`` words, or a single
    n-gram of all its words if it is shorter. A document word matches if it falls within any occurrence
    of an n-gram. Spans are zero-based, end-exclusive word ranges.

    Texts are searched without truncation, and null or empty texts have no words. Each row gets its own
    result, even if its ID is null or duplicated. Item IDs are deduplicated and cast to strings, with null
    mapped to the empty string. An empty benchmark produces no matches, empty ``docs`` produces no rows,
    and other columns are ignored.
    """
    return _find_benchmark_matches(docs, benchmark, ngram_size, block_bytes).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        _positions_to_spans(F.col("hit_words")).alias("spans"),
        F.sort_array(F.array_distinct("item_ids")).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows for which ``find_contamination`` reports no matches, preserving all columns."""
    return (
        _find_benchmark_matches(docs, benchmark, ngram_size, block_bytes)
        .filter(F.size("hit_words") == 0)
        .select("row.*")
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, block_bytes: int
) -> DataFrame:
    keyed_docs = with_join_key(docs)

    def scan_corpus(index: _StoredWindows) -> DataFrame:
        return_type = "n_words bigint, hit_words array<bigint>, item_ids array<string>"
        search_udf = make_text_udf(
            lambda: index.load().search, return_type, batch_bytes=2 << 20
        )
        return keyed_docs.withColumn("found", search_udf("text")).select(
            "doc_id", "key", "row", "found.*"
        )

    first_index, *remaining_indexes = _build_tables(
        _split_benchmark(benchmark, block_bytes), ngram_size
    )
    hits, staged_hits = scan_corpus(first_index), []
    for index in remaining_indexes:
        staged_hits.append(
            stage(hits.select("key", "hit_words", "item_ids")).filter(
                F.size("hit_words") > 0
            )
        )
        hits = scan_corpus(index)
    if not staged_hits:
        return hits
    array_cols = ("hit_words", "item_ids")
    agg_exprs = (
        F.flatten(F.collect_set(name)).alias(f"earlier_{name}") for name in array_cols
    )
    joined = hits.join(
        reduce(DataFrame.union, staged_hits).groupBy("key").agg(*agg_exprs),
        "key",
        "left",
    )
    return joined.withColumns(
        {
            name: F.sort_array(F.array_union(name, F.coalesce(f"earlier_{name}", name)))
            for name in array_cols
        }
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> DataFrame:
    """Assign benchmark items to blocks, returning (block, id, text).

    There is always at least one block. Each is smaller than ``block_bytes``, excluding its last item.
    """
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.select(item_id.alias("id"), text_or_empty().alias("text"))
    items = stage(items.withColumn("part", F.spark_partition_id()))
    item_bytes = F.octet_length("id").cast("bigint") + F.octet_length("text") + 16
    partition_sizes = dict(items.groupBy("part").agg(F.sum(item_bytes)).collect())
    if not partition_sizes:
        return create_local_dataframe(
            items.sparkSession,
            [{"block": 0}],
            {"block": "bigint", "id": "string", "text": "string"},
        )
    partition_offsets = accumulate(
        (partition_sizes.get(part, 0) for part in range(max(partition_sizes))),
        initial=0,
    )
    window = (
        Window.partitionBy("part")
        .orderBy("id", "text")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = (
        F.lit(list(partition_offsets))[F.col("part")]
        + F.sum(item_bytes).over(window)
        - item_bytes
    )
    return items.select(F.floor(offset / block_bytes).alias("block"), "id", "text")


def _build_tables(items: DataFrame, ngram_size: int) -> list["_StoredWindows"]:
    """Build each block's n-gram index on the executors and write it to shared storage."""

    def build_index(block: pa.Table) -> pa.Table:
        data = cloudpickle.dumps(_WindowIndex(block, ngram_size))
        chunks = [
            data[start : start + _CHUNK_BYTES]
            for start in range(0, len(data), _CHUNK_BYTES)
        ]
        return pa.table(
            {
                "block": [block["block"][0]] * len(chunks),
                "chunk": range(len(chunks)),
                "data": chunks,
            }
        )

    spark = items.sparkSession
    folder = scratch_folder(spark)
    index_chunks = items.groupBy("block").applyInArrow(
        build_index, f"block bigint, {_CHUNK_SCHEMA}"
    )
    # SparkFiles identifies a fetched directory by its basename only, so each name must be unique.
    suffixed_chunks = index_chunks.withColumn(
        "block", F.concat_ws("-", "block", F.lit(uuid.uuid4().hex))
    )
    suffixed_chunks.write.parquet(folder, partitionBy="block")
    names = storage.list_dir(spark, folder)
    return [
        _StoredWindows(spark, f"{folder}/{name}")
        for name in names
        if name.startswith("block=")
    ]


def _positions_to_spans(positions: Column) -> Column:
    """Merge consecutive sorted positions into end-exclusive (start, end) spans."""
    starts = F.filter(
        positions, lambda pos, index: ~F.get(positions, index - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, index: ~F.get(positions, index + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts,
        ends,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )


class _WindowIndex:
    """N-gram index over benchmark items. Patterns include the surrounding spaces, so only whole words match."""

    def __init__(self, items: pa.Table, ngram_size: int) -> None:
        words = WordBuffer(items["text"].combine_chunks())
        word_counts = np.diff(words.bounds)
        ngram_sizes = np.minimum(word_counts, ngram_size)
        ngram_counts = np.where(word_counts > 0, word_counts - ngram_sizes + 1, 0)
        self._item_ids = items["id"].combine_chunks().cast(pa.string())
        self._items = parent_indices(ngram_counts)
        self._widths = ngram_sizes[self._items]
        first = concat_ranges(words.bounds[:-1], ngram_counts)
        last = first + self._widths - 1
        self._patterns = PatternSet(
            words.data,
            words.starts[first] - 1,
            words.starts[last] + words.lengths[last] + 1,
        )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the word count, matched word positions and matching item IDs for each text."""
        words = WordBuffer(texts)
        hit_mask = np.zeros(len(words.starts), bool)
        pairs = [np.empty(0, np.int64)]
        for starts, ngram_ids in self._patterns.search(words.data):
            first = np.searchsorted(words.starts, starts)
            hit_mask[concat_ranges(first, self._widths[ngram_ids])] = True
            pairs.append(
                np.unique(
                    (np.searchsorted(words.bounds, first, "right") - 1) << 32
                    | self._items[ngram_ids]
                )
            )
        text_idx, item_idx = np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)
        positions = np.flatnonzero(hit_mask)
        hit_offsets = np.searchsorted(positions, words.bounds)
        columns = {
            "n_words": np.diff(words.bounds),
            "hit_words": to_list_array(
                positions - np.repeat(words.bounds[:-1], np.diff(hit_offsets)),
                hit_offsets,
            ),
            "item_ids": to_list_array(
                self._item_ids.take(item_idx),
                np.searchsorted(text_idx, range(len(texts) + 1)),
            ),
        }
        return pa.record_batch(columns).to_struct_array()


class _StoredWindows:
    """Handle to a block's stored index. Tasks read mounted paths directly and other paths via ``SparkFiles``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        location = urlparse(
            spark.read.schema(_CHUNK_SCHEMA).parquet(folder).inputFiles()[0]
        )
        self._path = PurePosixPath(unquote(location.path)).parent
        self._mounted = location.scheme == "file"
        if not self._mounted:
            spark.sparkContext.addFile(
                location.geturl().rpartition("/")[0], recursive=True
            )

    def load(self) -> _WindowIndex:
        """Read and deserialize the index from within a task."""
        path = str(self._path) if self._mounted else SparkFiles.get(self._path.name)
        chunks = (
            pq.read_table(path, partitioning=None, use_threads=False)
            .sort_by("chunk")["data"]
            .to_pylist()
        )
        return cloudpickle.loads(b"".join(chunks))
