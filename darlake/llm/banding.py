"""Locality-sensitive hashing (LSH) banding: find texts whose signatures match on an entire band.

Nearly all band keys are unique, so they are shuffled as packed 16-byte entries, and only those
that collide are expanded into rows.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darlake.llm.arrays import GOLDEN_RATIO_64, mix64, find_run_offsets
from darlake.llm.batches import (
    to_binary_array,
    slice_by_bytes,
    stream_groups,
    to_byte_buffer,
)
from darlake.llm.corpus import materialize_and_release_shuffles
from darlake.operators.joins import lookup_join

# Maps texts to a signature matrix of unsigned integers, with one row per text.
SignatureFn = Callable[[pa.Array], np.ndarray]

# A text is identified by two independent hashes, 96 bits in total.
TEXT_ID_COLUMNS = ("handle", "check")
# A bucket ID has a slot in its high 32 bits and a key in its low 32 bits. Entries are packed together by slot.
_ENTRY_DTYPE = np.dtype([("key", "<u4"), ("check", "<i4"), ("handle", "<i8")])
_SLOTS_PER_PARTITION = 16
_ENTRIES_PER_FLUSH = 1 << 20
_SIGNATURE_BATCH_BYTES = 128 << 10
_HOT_BUCKET_THRESHOLD = 8


def with_text_ids(texts_df: DataFrame) -> DataFrame:
    """Add ``TEXT_ID_COLUMNS`` by hashing the ``text`` column."""
    return texts_df.withColumns({"handle": F.xxhash64("text"), "check": F.hash("text")})


def find_candidate_blocks(
    texts_df: DataFrame, sign: SignatureFn, bands: int
) -> DataFrame:
    """Return ``TEXT_ID_COLUMNS`` and ``blocks`` for texts that share an LSH bucket with another text.

    The input must have the columns added by ``with_text_ids``. Any two texts in a bucket share a block.
    A block is the union of all buckets with the same minimum handle, so near-duplicates that collide
    in many bands are still verified only once.
    """
    slots = _SLOTS_PER_PARTITION * int(
        texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    emit_entries = partial(_emit_bucket_entries, sign, bands, slots)
    packed_df = texts_df.select(*TEXT_ID_COLUMNS, "text").mapInArrow(
        emit_entries, "route bigint, slot bigint, entries binary"
    )
    routed_df = packed_df.repartition("route").sortWithinPartitions("route")
    collisions_df = materialize_and_release_shuffles(
        routed_df.mapInArrow(
            _find_collisions, "bucket bigint, handle bigint, check int"
        )
    )
    bucket_blocks_df = materialize_and_release_shuffles(
        collisions_df.groupBy("bucket").agg(F.min("handle").alias("block"))
    )
    text_blocks_df = (
        lookup_join(collisions_df, bucket_blocks_df, ["bucket"])
        .select(*TEXT_ID_COLUMNS, "block")
        .distinct()
    )
    return text_blocks_df.groupBy(*TEXT_ID_COLUMNS).agg(
        F.collect_list("block").alias("blocks")
    )


def _emit_bucket_entries(
    sign: SignatureFn, bands: int, slots: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buckets, entries, num_buffered = [], [], 0
    for batch in batches:
        deduped_batch = batch.take(
            np.unique(_pack_text_ids(batch), return_index=True)[1]
        )
        text_ids = _pack_text_ids(deduped_batch)
        for chunk in slice_by_bytes(deduped_batch["text"], _SIGNATURE_BATCH_BYTES):
            buckets.append(
                _hash_bands(sign(deduped_batch["text"][chunk]), bands, slots)
            )
            entries.append(np.repeat(text_ids[chunk], bands))
            num_buffered += len(buckets[-1])
            if num_buffered >= _ENTRIES_PER_FLUSH:
                yield from _route_entries(
                    np.concatenate(buckets), np.concatenate(entries), slots
                )
                buckets, entries, num_buffered = [], [], 0
    if num_buffered:
        yield from _route_entries(
            np.concatenate(buckets), np.concatenate(entries), slots
        )


def _pack_text_ids(batch: pa.RecordBatch) -> np.ndarray:
    """Pack text IDs into entries with ``key`` unset, as raw bytes, which NumPy copies faster than structured arrays."""
    entries = np.zeros(len(batch), _ENTRY_DTYPE)
    for column in TEXT_ID_COLUMNS:
        entries[column] = batch[column].to_numpy()
    return entries.view(f"S{_ENTRY_DTYPE.itemsize}")


def _hash_bands(signatures: np.ndarray, bands: int, slots: int) -> np.ndarray:
    hashes = np.arange(bands, dtype=np.uint64) * GOLDEN_RATIO_64
    for band_values in np.hsplit(signatures, signatures.shape[1] // bands):
        hashes = mix64(hashes + band_values)
    return (hashes.ravel() % np.uint64(slots << 32)).view(np.int64)


def _route_entries(
    buckets: np.ndarray, entries: np.ndarray, slots: int
) -> Iterator[pa.RecordBatch]:
    """Pack entries by slot and assign the ``route`` shuffle key, salting hot buckets to limit skew.

    A locally hot bucket sends just one entry to its unsalted route, to detect collisions with other tasks.
    All of its entries also go to a salted route, which varies by sender, where they collide with each other.
    """
    order = np.argsort(buckets)
    buckets = buckets[order]
    entries = entries.take(order)
    entries.view(_ENTRY_DTYPE)["key"] = buckets
    bucket_offsets = find_run_offsets(buckets)
    is_hot = np.repeat(
        np.diff(bucket_offsets) >= _HOT_BUCKET_THRESHOLD, np.diff(bucket_offsets)
    )
    send_unsalted = ~is_hot
    send_unsalted[bucket_offsets[:-1]] = True
    for mask, salt in (
        (send_unsalted, 0),
        (is_hot, int(entries.view(_ENTRY_DTYPE)["handle"].min()) % slots),
    ):
        entry_slots = buckets[mask] >> 32
        slot_offsets = find_run_offsets(entry_slots)
        slot_ids = entry_slots[slot_offsets[:-1]]
        packed = to_binary_array(
            entries[mask].view(np.uint8), slot_offsets * _ENTRY_DTYPE.itemsize
        )
        yield pa.record_batch(
            {"route": (slot_ids + salt) % slots, "slot": slot_ids, "entries": packed}
        )


def _find_collisions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in stream_groups(batches, "route"):
        packed_batch = pa.concat_batches(list(group))
        data, offsets = to_byte_buffer(packed_batch["entries"])
        entries = data.view(_ENTRY_DTYPE)
        buckets = (
            np.repeat(
                packed_batch["slot"].to_numpy() << 32,
                np.diff(offsets) // _ENTRY_DTYPE.itemsize,
            )
            | entries["key"]
        )
        order = np.argsort(buckets)
        buckets = buckets[order]
        handles = entries["handle"][order]
        bucket_offsets = find_run_offsets(buckets)
        has_collision = np.minimum.reduceat(
            handles, bucket_offsets[:-1]
        ) != np.maximum.reduceat(handles, bucket_offsets[:-1])
        mask = np.repeat(has_collision, np.diff(bucket_offsets))
        collisions = pa.table(
            {
                "bucket": buckets[mask],
                **{column: entries[column][order[mask]] for column in TEXT_ID_COLUMNS},
            }
        )
        yield from collisions.group_by(
            collisions.column_names, use_threads=False
        ).aggregate([]).to_batches()
