"""Pack documents into fixed-length training sequences, splitting only those that exceed the capacity."""

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darlake.llm.arrays import lengths_to_offsets, concat_ranges
from darlake.llm.batches import to_list_array, stream_groups, make_text_udf
from darlake.llm.bin_search import best_fit_decreasing, improve_packing
from darlake.llm.corpus import with_join_key, materialize_and_release_shuffles
from darlake.llm.tokens import TEXT_BATCH_BYTES, Encoder, Vocabulary
from darlake.operators.ordering import with_row_number

SEQUENCE_TOKENS = 1024
PIECES_PER_GROUP = 20_000

_PIECE_SCHEMA = "piece int, start bigint, length bigint, ids_crc32 bigint"


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    with_ids: bool = False,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Tokenize documents and bin-pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, optionally ``ids``, sequence_id
    and offset.

    ``end_id`` is appended to each document's tokens. A document longer than ``capacity`` is split into
    pieces of that length, of which the first may be shorter. Pieces are sorted by length and assigned
    round-robin to groups of bounded size. Every group therefore has the same length distribution, so
    packing the groups independently loses little efficiency.

    A null or empty text yields only ``end_id``. Every row is packed regardless of its id. Ties in length
    are broken by doc_id, so the result does not depend on row order. Empty input returns no rows, and
    other columns are ignored.
    """
    piece_schema = _PIECE_SCHEMA + ", ids array<int>" * with_ids

    def make_splitter():
        return partial(
            _tokenize_and_split, Encoder(vocabulary), end_id, capacity, with_ids
        )

    split_udf = make_text_udf(
        make_splitter, f"array<struct<{piece_schema}>>", TEXT_BATCH_BYTES
    )
    pieces = with_join_key(docs).select("doc_id", F.inline_outer(split_udf("text")))
    # The serial number only breaks ties between identical pieces, so the sort can split them across partitions.
    materialized = materialize_and_release_shuffles(
        pieces.withColumn("serial", F.monotonically_increasing_id())
    )
    n_groups = max(1, -(-materialized.count() // pieces_per_group))
    ordered = with_row_number(
        materialized,
        ["length", "doc_id", "piece", "start", "ids_crc32", "serial"],
        "position",
    )
    assigned = ordered.drop("serial").withColumn("group", F.col("position") % n_groups)
    schema = pieces.select(
        "*",
        *(F.lit(0).cast("bigint").alias(name) for name in ("sequence_id", "offset")),
    ).schema
    grouped = assigned.repartition(n_groups, "group").sortWithinPartitions(
        "group", "position"
    )
    return grouped.mapInArrow(partial(_pack_groups, capacity), schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces packed ``with_ids`` into rows of sequence_id, ``ids`` and piece start ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.flatten(pieces["ids"]).alias("ids"), pieces["offset"].alias("offsets")
    )


def _tokenize_and_split(
    encoder: Encoder, end_id: int, capacity: int, with_ids: bool, texts: pa.Array
) -> pa.Array:
    ids, token_offsets = encoder.encode(texts)
    ids, doc_lengths = (
        np.insert(ids, token_offsets[1:], end_id),
        np.diff(token_offsets) + 1,
    )
    piece_counts = -(-doc_lengths // capacity)
    piece_offsets = lengths_to_offsets(piece_counts)
    piece_lengths = np.full(piece_offsets[-1], capacity)
    piece_lengths[piece_offsets[:-1]] = doc_lengths - (piece_counts - 1) * capacity
    split_points = lengths_to_offsets(piece_lengths)
    columns = {
        "piece": concat_ranges(0, piece_counts).astype(np.int32),
        "start": split_points[:-1]
        - np.repeat(split_points[piece_offsets[:-1]], piece_counts),
        "length": piece_lengths,
        "ids_crc32": pa.array(
            [
                zlib.crc32(ids[start:stop])
                for start, stop in pairwise(split_points.tolist())
            ],
            pa.int64(),
        ),
    }
    if with_ids:
        columns["ids"] = to_list_array(ids.view(np.int32), split_points)
    return to_list_array(pa.record_batch(columns).to_struct_array(), piece_offsets)


def _pack_groups(
    capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin-pack each group, using the unique position of a sequence's first piece as its sequence_id."""
    for group in stream_groups(batches, "group"):
        pieces = pa.concat_batches(list(group))
        lengths = pieces["length"].to_numpy().tolist()
        positions = pieces["position"].to_numpy()
        rows_by_length = defaultdict(list)
        for row, length in enumerate(lengths):
            rows_by_length[length].append(row)
        sequence_ids, offsets = np.empty((2, len(pieces)), np.int64)
        for sizes in improve_packing(best_fit_decreasing(lengths, capacity), capacity):
            rows = [rows_by_length[size].pop() for size in sizes]
            offset = 0
            for row in rows:
                sequence_ids[row], offsets[row] = positions[rows[0]], offset
                offset += lengths[row]
        packed = pieces.drop_columns(["position", "group"]).append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        yield packed.append_column("offset", pa.array(offsets))
