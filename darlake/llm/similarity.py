"""Cluster similar texts using LSH banding, exact Jaccard verification and union-find.

Candidates are verified in tiles of bounded size, and each tile emits a spanning forest instead of all
matching pairs. A block too large for one tile is first split into overlapping tiles, which connects a
group of near-duplicates in linear time. A second pass compares the outliers (texts outside the block's
largest cluster) with every other text in the block, so no edge is missed.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darlake.llm.arrays import (
    lengths_to_offsets,
    count_distinct,
    parent_indices,
    find_run_offsets,
)
from darlake.llm.banding import (
    TEXT_ID_COLUMNS,
    SignatureFn,
    find_candidate_blocks,
    with_text_ids,
)
from darlake.llm.batches import rebatch, rebatch_by_key
from darlake.llm.components import find_connected_components, build_spanning_edges
from darlake.llm.corpus import digest, materialize_and_release_shuffles
from darlake.operators.joins import lookup_join
from darlake.operators.ordering import keep_first

# Fixed overhead added to each text's byte length, which also limits the number of texts per tile.
_TEXT_WEIGHT = 1 << 10
_TILE_WEIGHT = 128 << 10
# Second-pass tiles are larger because each text is replicated to many of them.
_STRAY_TILE_WEIGHT = 4 * _TILE_WEIGHT
# Above this many outlier tiles in a block, counting shingles is cheaper than comparing texts.
_STRAY_TILES_UNSCREENED = 8
_MATRIX_CELLS = 1 << 22
_BATCH_BYTES = 128 << 10
# A sort key packs the tile index within the batch, 39 bits of the shingle hash, and the row index.
_TILE_SHIFT, _ROW_BITS = 52, 13


@dataclass(frozen=True)
class SimilarityMeasure:
    """A Jaccard similarity measure. ``shingle`` maps texts to hashed set elements and their offsets."""

    shingle: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    sign: SignatureFn
    bands: int
    threshold: float


def distinct_texts(
    texts: DataFrame, measure: SimilarityMeasure, order: Sequence[str] = ()
) -> DataFrame:
    """Materialize one row per distinct ``text``, with the ``order`` columns of its first occurrence.

    ``text``, ``blocks`` and ``node`` (the text's ``corpus.digest``) are populated for LSH candidates
    and null for all other rows. Exact duplicates are removed before the shuffle.
    """
    texts = with_text_ids(texts.select(*order, "text"))
    blocks = find_candidate_blocks(texts, measure.sign, measure.bands)
    deduped = keep_first(texts, TEXT_ID_COLUMNS, order or TEXT_ID_COLUMNS).join(
        blocks, list(TEXT_ID_COLUMNS), "left"
    )
    exprs = {
        "text": F.col("text"),
        "node": digest(F.col("text")),
        "weight": F.octet_length("text") + _TEXT_WEIGHT,
    }
    candidate_cols = (
        F.when(F.col("blocks").isNotNull(), expr).alias(name)
        for name, expr in exprs.items()
    )
    return materialize_and_release_shuffles(
        deduped.select(*order, "blocks", *candidate_cols)
    )


def cluster_similar_texts(deduped: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Cluster the output of ``distinct_texts`` into connected components of similar pairs.

    Returns a mapping from ``node`` to ``root``. A text missing from the result is its own root.
    """
    members = deduped.select(
        F.explode("blocks").alias("block"), "node", "weight", "text"
    )
    block_weights = members.groupBy("block").agg(F.sum("weight").alias("total"))
    oversized = materialize_and_release_shuffles(
        block_weights.filter(F.col("total") > _TILE_WEIGHT)
    )
    n_tiles = F.coalesce(F.ceil(F.col("total") * 2 / _TILE_WEIGHT), F.lit(1))
    tile_ids = F.array_distinct(
        F.array(
            *(F.xxhash64("block", _assign_tile(n_tiles, seed)) for seed in range(2))
        )
    )
    tiled = lookup_join(members, oversized, ["block"], "left").withColumn(
        "tile", F.explode(tile_ids)
    )
    roots = find_connected_components(_verify_candidates(tiled, measure))
    return (
        roots
        if oversized.isEmpty()
        else _add_cross_tile_edges(
            lookup_join(members, oversized, ["block"]), roots, measure
        )
    )


def _assign_tile(n_tiles: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64("block", "node", F.lit(seed)), n_tiles)


def _add_cross_tile_edges(
    members: DataFrame, roots: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Update ``roots`` with any edges missed when oversized blocks were split into tiles."""
    labelled = materialize_and_release_shuffles(
        members.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    mixed_blocks = _find_multi_cluster_blocks(labelled)
    expensive_blocks = mixed_blocks.filter(
        F.col("stray_parts") > _STRAY_TILES_UNSCREENED
    ).select("block")
    if not expensive_blocks.isEmpty():
        isolated = _find_isolated_members(
            lookup_join(labelled, expensive_blocks, ["block"]), measure
        )
        labelled = materialize_and_release_shuffles(
            labelled.join(isolated, ["block", "node"], "left_anti")
        )
        mixed_blocks = _find_multi_cluster_blocks(labelled)
    if mixed_blocks.isEmpty():
        return roots

    def build_tile_ids(
        count_col: str, tile_id_fn: Callable[[Column], Column]
    ) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col(count_col) - 1), tile_id_fn)

    member_tiles = build_tile_ids(
        "stray_parts", lambda i: F.xxhash64("block", i, _assign_tile(F.col("parts"), 0))
    )
    outlier_tiles = build_tile_ids(
        "parts", lambda i: F.xxhash64("block", _assign_tile(F.col("stray_parts"), 1), i)
    )
    tile_ids = F.when(F.col("root") == F.col("largest"), member_tiles).otherwise(
        F.array_union(member_tiles, outlier_tiles)
    )
    tiled = lookup_join(labelled, mixed_blocks, ["block"]).select(
        F.explode(tile_ids).alias("tile"), "root", "text"
    )
    merged = find_connected_components(
        _verify_candidates(tiled.withColumnRenamed("root", "node"), measure)
    )
    remapped = lookup_join(roots, merged.toDF("root", "merged"), ["root"], "left")
    return materialize_and_release_shuffles(
        remapped.select("node", F.coalesce("merged", "root").alias("root")).union(
            merged
        )
    )


def _find_multi_cluster_blocks(labelled: DataFrame) -> DataFrame:
    """Return each multi-cluster block with its largest cluster and tile counts for all texts and for outliers."""
    clusters = labelled.groupBy("block", "root").agg(F.sum("weight").alias("weight"))
    blocks = clusters.groupBy("block").agg(
        F.max(F.struct("weight", "root"))["root"].alias("largest"),
        F.ceil(F.sum("weight") / _STRAY_TILE_WEIGHT).alias("parts"),
        F.ceil((F.sum("weight") - F.max("weight")) / _STRAY_TILE_WEIGHT).alias(
            "stray_parts"
        ),
    )
    return materialize_and_release_shuffles(blocks.filter(F.col("stray_parts") > 0))


def _find_isolated_members(members: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Return (block, node) for members with too many unshared shingles to match any other member.

    This prunes, in linear time, large blocks of dissimilar texts that only share boilerplate.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, "text", _BATCH_BYTES):
            rows, shingles, _ = count_distinct(*measure.shingle(batch["text"]))
            nodes = batch["node"].take(rows)
            set_sizes = np.bincount(rows)[rows]
            yield pa.record_batch(
                {"node": nodes, "element": shingles.view(np.int64), "size": set_sizes}
            )

    shingles = (
        members.select("node", "text")
        .distinct()
        .mapInArrow(explode_shingles, "node binary, element bigint, size bigint")
    )
    doc_freqs = shingles.groupBy("element").agg(
        F.count("*").alias("n"), F.min(F.struct("node", "size")).alias("only")
    )
    unshared_counts = (
        doc_freqs.filter(F.col("n") == 1).groupBy("only.node", "only.size").count()
    )
    isolated = unshared_counts.filter(
        (F.col("size") - F.col("count")) / F.col("size") < measure.threshold
    )
    return members.select("block", "node").join(isolated, "node", "left_semi")


def _verify_candidates(tiled: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    tiles = (
        tiled.select("tile", "node", "text")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiles.mapInArrow(
        partial(_verify_tiles, measure), "node binary, parent binary"
    )


def _verify_tiles(
    measure: SimilarityMeasure, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify each batch of tiles with one sort by (tile, shingle, row). Most tiles contain a single pair."""
    for batch in rebatch_by_key(rebatch(batches, "text", _BATCH_BYTES), "tile"):
        hashes, offsets = measure.shingle(batch["text"])
        tile_offsets = find_run_offsets(batch["tile"].to_numpy())
        row_tags = parent_indices(np.diff(tile_offsets)) << _TILE_SHIFT | np.arange(
            len(batch)
        )
        keys = (hashes >> (64 - _TILE_SHIFT + _ROW_BITS) << _ROW_BITS).view(
            np.int64
        ) | np.repeat(row_tags, np.diff(offsets))
        keys.sort()
        keys = keys[find_run_offsets(keys)[:-1]]
        rows = keys & (2**_ROW_BITS - 1)
        key_offsets = np.searchsorted(keys, np.arange(len(tile_offsets)) << _TILE_SHIFT)
        is_repeat = np.zeros(len(keys) + 1, bool)
        is_repeat[1:-1] = keys[1:] ^ keys[:-1] < 2**_ROW_BITS

        n_shared = np.diff(lengths_to_offsets(is_repeat)[key_offsets])
        matches = tile_offsets[:-1][
            (np.diff(tile_offsets) == 2)
            & (n_shared / (np.diff(key_offsets) - n_shared) >= measure.threshold)
        ]
        pairs = [np.array((matches, matches + 1))]
        set_sizes = np.bincount(rows)
        for tile in np.flatnonzero(np.diff(tile_offsets) > 2):
            (row_start, row_stop), (start, stop) = (
                tile_offsets[tile : tile + 2],
                key_offsets[tile : tile + 2],
            )
            intersection = _count_overlaps(
                rows[start:stop] - row_start,
                is_repeat[start : stop + 1],
                row_stop - row_start,
            )
            union = (
                set_sizes[row_start:row_stop, None]
                + set_sizes[row_start:row_stop]
                - intersection
            )
            pairs.append(
                np.add(np.nonzero(intersection / union >= measure.threshold), row_start)
            )
        yield build_spanning_edges(batch["node"], *np.concatenate(pairs, axis=1))


def _count_overlaps(
    rows: np.ndarray, is_repeat: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count shared shingles for each pair of texts. ``is_repeat`` marks entries that repeat the previous shingle."""
    is_shared = is_repeat[1:] | is_repeat[:-1]
    rows = rows[is_shared]
    columns = np.cumsum(~is_repeat[:-1][is_shared])
    overlaps, start = np.zeros((n_texts, n_texts)), 0
    while start < len(rows):
        stop = columns.searchsorted(columns[start] + _MATRIX_CELLS // n_texts)
        incidence = np.zeros(
            (n_texts, columns[stop - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:stop], columns[start:stop] - columns[start]] = 1
        overlaps += incidence @ incidence.T
        start = stop
    return overlaps
