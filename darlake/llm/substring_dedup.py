"""Remove long substrings that occur more than once in a corpus, using sharded suffix arrays.

A *window* is a string of ``width`` bytes, and its *anchor* is the minimum hash of its byte n-grams.
Identical windows have the same anchor, and adjacent windows usually share one, so there are few anchors.
Anchors are only used to find candidates, never to confirm a match:

1. A window whose anchor occurs once in the corpus cannot be a duplicate. The remaining windows form
   candidate passages, which are partitioned by anchor so that most duplicates land in the same shard.
2. Each shard's suffix array and longest common prefix (LCP) array identify its duplicate windows.
3. When an anchor occurs in multiple shards, each shard emits its distinct windows in suffix order, and
   the sorted runs are merged by binary search. Shards with no anchor in common are never compared.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from darlake.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    rolling_hashes,
    find_run_offsets,
)
from darlake.llm.batches import to_binary_array, to_list_array, rebatch, to_byte_buffer
from darlake.llm.corpus import with_join_key, materialize_and_release_shuffles
from darlake.llm.suffix_arrays import PrefixComparator, build_suffix_array
from darlake.operators.joins import lookup_join

WINDOW_BYTES = 400
SHARD_BYTES = 512 << 10

# Long texts are processed in overlapping sections of this many windows.
_WINDOWS_PER_SECTION = 1 << 16
# Frequent anchors are salted to limit skew. These set the target occurrences per salt value and per merge group.
_COPIES_PER_SALT = 32
_COPIES_PER_MERGE = 512
_HASHING_BYTES = 64 << 10
_MERGE_BYTES = 2 << 20


def remove_repeated_substrings(
    docs: DataFrame, width: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove repeated substrings of at least ``width`` bytes from each document.

    Returns doc_id, n_bytes, the maximal removed ``spans`` and the remaining bytes (``kept``) for each row.

    A byte of a UTF-8 text is removed if it lies in a substring of ``width`` bytes that also occurs at
    another position in any text. All occurrences are removed, including overlapping ones, and matches
    never cross document boundaries. Spans are zero-based, end-exclusive byte ranges. A span boundary
    may fall inside a multi-byte character, so ``kept`` is binary.

    Null texts are treated as empty, and long texts are searched in full. Each row is a separate document
    regardless of its id, so duplicate rows match each other and both have their text removed. Empty
    input returns no rows, and other columns are ignored.
    """
    if not 2 <= width <= _WINDOWS_PER_SECTION:
        raise ValueError(f"The width must be from 2 to {_WINDOWS_PER_SECTION} bytes.")
    texts = with_join_key(docs).select(
        "key", F.col("text").cast("binary").alias("text")
    )
    span_schema = (
        f"key {texts.schema['key'].dataType.simpleString()}, start bigint, end bigint"
    )

    runs = materialize_and_release_shuffles(
        texts.mapInArrow(
            partial(_find_anchor_runs, width),
            f"{span_schema}, anchor bigint, periodic boolean",
        )
    )
    shards = (
        _extract_candidate_passages(texts, runs, width)
        .repartition("home")
        .sortWithinPartitions("home")
    )
    segment_schema = "merge bigint, shard bigint, text binary, offsets array<int>, ranks array<int>, settled boolean"
    shard_results = materialize_and_release_shuffles(
        shards.mapInArrow(
            partial(_search, width, shard_bytes),
            f"{span_schema}, segment struct<{segment_schema}>",
        )
    )

    segments = shard_results.filter(F.col("segment").isNotNull()).select(
        "key", "start", "segment.*"
    )
    # Known duplicate windows are only needed for other windows to match against, so one copy is enough.
    known_duplicates = segments.filter("settled").dropDuplicates(
        ["merge", "text", "offsets"]
    )
    merge_groups = (
        segments.filter("not settled")
        .union(known_duplicates)
        .repartition("merge")
        .sortWithinPartitions("merge")
    )
    cross_shard_spans = merge_groups.mapInArrow(
        partial(_find_cross_shard_repeats, width), span_schema
    )
    local_spans = shard_results.filter(F.col("segment").isNull()).drop("segment")

    all_spans = _with_merged_span_start(
        local_spans.union(cross_shard_spans).distinct(), F.lit(False)
    )
    merged_spans = all_spans.groupBy("key", F.col("stretch").alias("start")).agg(
        F.max("end").alias("end")
    )
    spans_by_doc = materialize_and_release_shuffles(
        merged_spans.groupBy("key").agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
        )
    )
    annotated = texts.join(spans_by_doc, "key", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    n_bytes = F.octet_length("text").cast("bigint")
    return annotated.select(
        "key.doc_id",
        n_bytes.alias("n_bytes"),
        "spans",
        _remove_spans("text", "spans").alias("kept"),
    )


def _extract_candidate_passages(
    texts: DataFrame, runs: DataFrame, width: int
) -> DataFrame:
    """Return passages that may contain duplicate windows, with their anchor runs and partition key ``home``."""
    anchor_counts = runs.groupBy("anchor").agg(
        F.count("*").alias("copies"), F.bool_or("periodic").alias("periodic")
    )
    repeated_anchors = materialize_and_release_shuffles(
        anchor_counts.filter((F.col("copies") > 1) | F.col("periodic")).drop("periodic")
    )
    candidate_runs = lookup_join(
        runs.drop("periodic"), repeated_anchors, ["anchor"]
    ).distinct()
    passages = (
        _with_merged_span_start(
            candidate_runs, F.col("start") % _WINDOWS_PER_SECTION == 0
        )
        .groupBy("key", "stretch")
        .agg(
            F.collect_list(F.struct("start", "end", "anchor", "copies")).alias("runs"),
            F.min(F.struct("anchor", "copies")).alias("lead"),
            (F.max("end") - F.col("stretch") + width - 1).alias("length"),
        )
    )
    salt = F.pmod(
        F.xxhash64("key", "stretch"), F.ceil(F.col("lead.copies") / _COPIES_PER_SALT)
    )
    return texts.join(materialize_and_release_shuffles(passages), "key").select(
        F.xxhash64("lead.anchor", salt).alias("home"),
        "key",
        F.col("stretch").alias("start"),
        F.col("text").substr(F.col("stretch") + 1, F.col("length")).alias("text"),
        "runs",
    )


def _with_merged_span_start(spans: DataFrame, force_split: Column) -> DataFrame:
    """Add ``stretch``, the start offset of each span's group of adjacent or overlapping spans."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = F.when(
        prev_max_end.isNull() | (F.col("start") > prev_max_end) | force_split,
        F.col("start"),
    )
    return spans.withColumn("stretch", group_start).withColumn(
        "stretch", F.max("stretch").over(window_spec)
    )


def _remove_spans(text_col: str, spans_col: str) -> Column:
    """Return the bytes outside the sorted spans. ``array_join`` requires strings; the casts preserve all bytes."""
    starts = F.array_prepend(F.col(spans_col)["end"], F.lit(0).cast("bigint"))
    ends = F.array_append(
        F.col(spans_col)["start"], F.octet_length(text_col).cast("bigint")
    )
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.col(text_col)
        .substr(start + 1, end - start)
        .cast("string"),
    )
    return F.array_join(gaps, "").cast("binary")


def _find_anchor_runs(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows that share an anchor. A run is ``periodic`` if its anchor recurs within it."""
    for batch in rebatch(batches, "text", 16 * _HASHING_BYTES):
        data, offsets = to_byte_buffer(batch["text"])
        window_counts = np.maximum(np.diff(offsets) - width + 1, 0)
        if not window_counts.any():
            continue
        change_points, anchors, recurrences = _select_anchors(data, width)
        section_counts = -(-window_counts // _WINDOWS_PER_SECTION)
        section_starts = (
            np.repeat(offsets[:-1], section_counts)
            + concat_ranges(0, section_counts) * _WINDOWS_PER_SECTION
        )
        split_points = np.sort(
            np.concatenate(
                (change_points, section_starts, offsets[:-1] + window_counts)
            )
        )
        rows = np.searchsorted(offsets[:-1], split_points[:-1], "right") - 1
        is_valid = (split_points[:-1] < split_points[1:]) & (
            split_points[:-1] < offsets[rows] + window_counts[rows]
        )
        starts = split_points[:-1][is_valid]
        ends = split_points[1:][is_valid]
        rows = rows[is_valid]
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows),
                "start": starts - offsets[rows],
                "end": ends - offsets[rows],
                "anchor": anchors[np.searchsorted(change_points, starts, "right") - 1],
                "periodic": np.searchsorted(recurrences, starts)
                < np.searchsorted(recurrences, ends),
            }
        )


def _select_anchors(data: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Select anchors by winnowing.

    Returns the positions where the anchor changes, the new anchor at each, and the positions where one
    occurrence of the anchor leaves the window and another occurrence replaces it.
    """
    ngram_size = width * 2 // 3
    ngrams_per_window = width - ngram_size + 1
    results = []
    for start in range(0, len(data) - width + 1, _HASHING_BYTES):
        min_hashes = hashes = rolling_hashes(
            data[start : start + _HASHING_BYTES + width], ngram_size
        ).view(np.int64)
        covered = 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        change_points = find_run_offsets(min_hashes)[1 if start else 0 : -1]
        is_recurrence = (hashes[: len(min_hashes) - 1] == min_hashes[:-1]) & (
            min_hashes[1:] == min_hashes[:-1]
        )
        results.append(
            (
                change_points + start,
                min_hashes[change_points],
                np.flatnonzero(is_recurrence) + start,
            )
        )
    return tuple(map(np.concatenate, zip(*results)))


class _TextBuffer:
    """Rows of (key, start, text), with their texts concatenated into one byte buffer."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        self.data, self.bounds = to_byte_buffer(rows["text"])
        self._keys = rows["key"]
        # Add a row's shift to a position in its document to get the position in ``data``.
        self.shifts = self.bounds[:-1] - rows["start"].to_numpy()

    def locate(self, starts: np.ndarray, ends: np.ndarray) -> dict:
        """Map ranges of ``data`` to document-relative (key, start, end) columns."""
        rows = np.searchsorted(self.bounds, starts, "right") - 1
        return {
            "key": self._keys.take(rows),
            "start": starts - self.shifts[rows],
            "end": ends - self.shifts[rows],
        }

    def cover(self, windows: np.ndarray, width: int) -> dict:
        """Return the document spans covered by the windows starting at the given positions."""
        mask = np.zeros(len(self.data) + 2, bool)
        mask[windows + 1] = True
        edges = np.flatnonzero(mask[1:] != mask[:-1])
        return self.locate(edges[::2], edges[1::2] + width - 1)


def _search(
    width: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's duplicate spans and the text segments needed for cross-shard comparison."""
    for shard_index, passages in enumerate(rebatch(batches, "text", shard_bytes)):
        shard = _TextBuffer(passages)
        starts, ends, anchors, global_counts = (
            field.to_numpy() for field in passages["runs"].flatten().flatten()
        )
        shifts = np.repeat(shard.shifts, passages["runs"].value_lengths().to_numpy())
        run_by_position = np.full(len(shard.data), -1, np.int32)
        run_by_position[concat_ranges(starts + shifts, ends - starts)] = parent_indices(
            ends - starts
        )

        suffix_array = build_suffix_array(shard.data, width)
        prefix_ids = np.cumsum(
            PrefixComparator(shard.data, width).with_predecessors(suffix_array) < width
        )
        is_window = run_by_position[suffix_array] >= 0
        windows = suffix_array[is_window]
        group_offsets = find_run_offsets(prefix_ids[is_window])
        is_repeated = np.diff(group_offsets) > 1
        distinct_windows = windows[group_offsets[:-1]]

        _, inverse, local_counts = np.unique(
            anchors, return_inverse=True, return_counts=True
        )
        needs_merge = (local_counts[inverse] < global_counts)[
            run_by_position[distinct_windows]
        ]
        runs = run_by_position[distinct_windows[needs_merge]]
        shard_id = TaskContext.get().partitionId() << 32 | shard_index
        segments = _pack_segments(
            shard,
            shard_id,
            width,
            distinct_windows[needs_merge],
            is_repeated[needs_merge],
            runs,
            anchors[runs],
            global_counts[runs],
        )
        yield segments
        spans = shard.cover(
            windows[np.repeat(is_repeated, np.diff(group_offsets))], width
        )
        yield pa.record_batch(
            {**spans, "segment": pa.nulls(len(spans["key"]), segments["segment"].type)}
        )


def _pack_segments(
    shard: _TextBuffer,
    shard_id: int,
    width: int,
    windows: np.ndarray,
    is_repeated: np.ndarray,
    runs: np.ndarray,
    anchors: np.ndarray,
    anchor_counts: np.ndarray,
) -> pa.RecordBatch:
    """Pack windows, given in suffix order, into one shared text segment per run and merge key."""
    merge_keys = anchors.copy()
    skewed = np.flatnonzero(anchor_counts > _COPIES_PER_MERGE)
    if len(skewed):
        content_hashes = rolling_hashes(shard.data, width)[windows[skewed]] >> 32
        merge_keys[skewed] ^= content_hashes.view(np.int64) % (
            anchor_counts[skewed] // _COPIES_PER_MERGE + 1
        )
    ranks = np.argsort(runs.astype(np.int64) << 32 | merge_keys ^ anchors)
    windows = windows[ranks]
    segment_offsets = find_run_offsets(runs[ranks], merge_keys[ranks])
    starts = np.minimum.reduceat(windows, segment_offsets[:-1])
    ends = np.maximum.reduceat(windows, segment_offsets[:-1]) + width
    text = memoryview(shard.data)
    segment_bytes = b"".join(
        text[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    )
    segments = {
        "merge": merge_keys[ranks[segment_offsets[:-1]]],
        "shard": np.full(len(starts), shard_id),
        "text": to_binary_array(
            np.frombuffer(segment_bytes, np.uint8), lengths_to_offsets(ends - starts)
        ),
        "offsets": to_list_array(
            (windows - np.repeat(starts, np.diff(segment_offsets))).astype(np.int32),
            segment_offsets,
        ),
        "ranks": to_list_array(ranks.astype(np.int32), segment_offsets),
        "settled": np.logical_and.reduceat(is_repeated[ranks], segment_offsets[:-1]),
    }
    return pa.record_batch(
        {
            **shard.locate(starts, ends),
            "segment": pa.record_batch(segments).to_struct_array(),
        }
    )


def _find_cross_shard_repeats(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spans duplicated across shards. A merge group that spans batches carries over its distinct windows."""
    carryover: list[pa.RecordBatch] = []
    for batch in rebatch(batches, "text", _MERGE_BYTES):
        segments = pa.concat_batches([*carryover, batch])
        buffer = _TextBuffer(segments)
        merge_keys = segments["merge"].to_numpy()
        shard_ids = segments["shard"].to_numpy()
        run_order = np.lexsort((shard_ids, merge_keys))
        runs = np.empty(len(segments), np.int64)
        runs[run_order] = parent_indices(
            np.diff(find_run_offsets(merge_keys[run_order], shard_ids[run_order]))
        )

        rows = parent_indices(segments["offsets"].value_lengths().to_numpy())
        order = np.argsort(runs[rows] << 32 | segments["ranks"].flatten().to_numpy())
        rows = rows[order]
        windows = buffer.bounds[rows] + segments["offsets"].flatten().to_numpy()[order]
        is_repeated, is_dropped = PrefixComparator(buffer.data, width).merge(
            windows, merge_keys[rows], shard_ids[rows]
        )
        yield pa.record_batch(buffer.cover(windows[is_repeated], width))
        carryover = [
            segments.take(
                np.unique(rows[~is_dropped & (merge_keys[rows] == merge_keys[-1])])
            )
        ]
