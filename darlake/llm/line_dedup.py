"""Remove exact and near-duplicate lines, such as menus, footers and notices, across a corpus."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darlake.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, mix64, hash_shingles
from darlake.llm.batches import to_byte_buffer
from darlake.llm.corpus import with_join_key
from darlake.llm.similarity import (
    SimilarityMeasure,
    distinct_texts,
    cluster_similar_texts,
)
from darlake.operators.ordering import keep_first

_LINE_POSITION_COLUMNS = ("doc_id", "variant", "line")
_EMPTY_BIN = np.uint32(2**32 - 1)


@dataclass(frozen=True)
class LineDedupConfig:
    """Lines are duplicates if the Jaccard similarity of their ``width``-character shingles is at least ``threshold``.

    The default LSH bands give a candidate recall of 99.8% at similarity 0.8, and 99.99% at 0.85.
    """

    threshold: float = 0.8
    width: int = 5
    bands: int = 20
    band_rows: int = 6


def dedup_lines(
    docs: DataFrame, rules: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return doc_id, n_lines, n_removed, ``removed_lines`` (zero-based) and the deduplicated ``text`` for each row.

    Lines are split on line feeds and trimmed for comparison; a line shorter than the shingle width is a
    single shingle. The first line by (doc_id, line) is kept from each connected component of similar lines.
    Null ids sort first, and ties between rows with the same id are broken by a hash of the text.

    Blank lines are always kept, so a null or empty text yields one line and an empty text. Long texts are
    not truncated. Rows with the same id and text count as one document, and each receives its result.
    Empty input returns no rows, and other columns are ignored.
    """
    return _with_kept_lines(docs, rules).select(
        "doc_id",
        F.size("lines").cast("bigint").alias("n_lines"),
        F.size("removed_lines").cast("bigint").alias("n_removed"),
        "removed_lines",
        "text",
    )


def drop_repeated_lines(
    docs: DataFrame, rules: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return ``docs`` with text deduplicated as in ``dedup_lines``, dropping rows whose lines were all removed."""
    is_unchanged = F.size("removed_lines") == 0
    retained_docs = _with_kept_lines(docs, rules).filter(
        F.col("firsts").isNotNull() | is_unchanged
    )
    text = F.when(is_unchanged, F.col("row.text")).otherwise(F.col("text"))
    return retained_docs.select(
        F.col("row").withField("text", text).alias("row")
    ).select("row.*")


def _trim_line(line: Column) -> Column:
    """Strip surrounding whitespace. Use ``trim`` where possible, because ``btrim`` scans the whole line."""
    trimmed = F.trim(line)
    needs_btrim = reduce(
        or_, (trimmed.startswith(char) | trimmed.endswith(char) for char in "\t\r")
    )
    return F.when(needs_btrim, F.btrim(line, F.lit(" \t\r"))).otherwise(trimmed)


def _with_kept_lines(docs: DataFrame, rules: LineDedupConfig) -> DataFrame:
    keyed_docs = with_join_key(docs)
    raw_lines = F.split("text", "\n")
    trimmed_lines = F.transform(raw_lines, _trim_line)
    lines = keyed_docs.select(
        "key.*", F.posexplode_outer(trimmed_lines).alias("line", "text")
    ).filter(F.col("text") != "")
    hasher = _LineHasher(rules)
    measure = SimilarityMeasure(
        hasher.shingle, hasher.sign, rules.bands, rules.threshold
    )
    distinct_lines = distinct_texts(lines, measure, _LINE_POSITION_COLUMNS)

    # Track retained lines instead of removed ones so that join keys stay unique and frequent lines cause no skew.
    clustered = distinct_lines.filter(F.col("node").isNotNull()).join(
        cluster_similar_texts(distinct_lines, measure), "node", "left"
    )
    first_per_cluster = keep_first(
        clustered.withColumn("root", F.coalesce("root", "node")),
        ["root"],
        _LINE_POSITION_COLUMNS,
    )
    retained_lines = (
        distinct_lines.filter(F.col("node").isNull())
        .select(*_LINE_POSITION_COLUMNS)
        .union(first_per_cluster.select(*_LINE_POSITION_COLUMNS))
    )
    keyed_lines = retained_lines.select(
        F.struct("doc_id", "variant").alias("key"), "line"
    ).repartition("key")
    retained_by_doc = keyed_lines.groupBy("key").agg(
        F.collect_list("line").alias("firsts")
    )

    blank_indices = F.array_compact(
        F.transform("lines", lambda line, index: F.when(_trim_line(line) == "", index))
    )
    return (
        keyed_docs.join(retained_by_doc, "key", "left")
        .withColumn("lines", raw_lines)
        .withColumn(
            "kept",
            F.sort_array(F.concat(F.coalesce("firsts", F.array()), blank_indices)),
        )
        .withColumn(
            "removed_lines",
            F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "kept"),
        )
        .withColumn(
            "text",
            F.array_join(
                F.transform("kept", lambda index: F.col("lines")[index]), "\n"
            ),
        )
    )


class _LineHasher:
    """One-permutation MinHash (Li, Owen and Zhang 2012) with optimal densification (Shrivastava 2017).

    Each shingle is hashed once, into one bin. An empty bin copies its value from the first non-empty
    bin in its own probe sequence.
    """

    def __init__(self, rules: LineDedupConfig) -> None:
        self._width = rules.width
        self._size = rules.bands * rules.band_rows
        random_keys = mix64(
            np.arange(1, self._size**2 + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        self._lenders = np.argsort(random_keys.reshape(self._size, self._size), axis=0)

    def shingle(self, lines: pa.Array, bits: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """Return the character shingle hashes and their per-line offsets."""
        code_points = np.frombuffer(
            str(to_byte_buffer(lines)[0], "utf-8").encode("utf-32-le"), np.uint32
        )
        return hash_shingles(
            code_points + 1,
            lengths_to_offsets(pc.utf8_length(lines).to_numpy()),
            self._width,
            bits,
        )

    def sign(self, lines: pa.Array) -> np.ndarray:
        """Compute a MinHash signature for each line.

        Signatures only generate candidate pairs, so they can use narrower hashes than verification does.
        """
        hashes, offsets = self.shingle(lines, bits=32)
        flat_indices = np.repeat(np.arange(len(lines)) * self._size, np.diff(offsets))
        flat_indices += (hashes >> 16) * self._size >> 16
        min_hashes = np.full(len(lines) * self._size, _EMPTY_BIN)
        np.minimum.at(min_hashes, flat_indices, hashes)

        signatures = min_hashes.copy()
        empty_indices = np.flatnonzero(min_hashes == _EMPTY_BIN)
        bins = empty_indices % self._size
        for source_bins in self._lenders:
            if not len(empty_indices):
                break
            signatures[empty_indices] = fill_values = min_hashes[
                empty_indices - bins + source_bins[bins]
            ]
            unfilled = np.flatnonzero(fill_values == _EMPTY_BIN)
            empty_indices = empty_indices[unfilled]
            bins = bins[unfilled]
        return signatures.reshape(len(lines), self._size)
