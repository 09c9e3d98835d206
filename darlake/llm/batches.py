"""Utilities for sizing Arrow batches by bytes. Spark's row-based limit is a poor proxy for text size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from darlake.llm.arrays import find_run_offsets, slice_by_size

# Fixed per-row overhead, so that batches of empty strings are also bounded.
_ROW_BYTES = 64


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, treating nulls as empty."""
    values = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the bytes. Inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of at most ``max_bytes`` of text. An oversized value gets its own slice."""
    return slice_by_size(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy() + _ROW_BYTES, max_bytes
    )


def make_text_udf(
    make_batch_fn: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    batch_bytes: int,
) -> Callable[[Column], Column]:
    """Create an Arrow text UDF. Each task calls ``make_batch_fn`` once and applies the result to every batch."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for texts in batches:
            batch_fn = batch_fn or make_batch_fn()
            yield pa.concat_arrays(
                [
                    batch_fn(texts[row_slice])
                    for row_slice in slice_by_bytes(texts, batch_bytes)
                ]
            )

    return F.arrow_udf(process_batches, return_type)


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` of ``column``, or a single oversized row."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column], max_bytes):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer key so that no key spans batches. Each group must fit in memory."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def stream_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield one lazy batch iterator per key from rows sorted by an integer key. Groups may be of any size."""

    def split_by_key() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, stop in pairwise(find_run_offsets(keys).tolist()):
                yield keys[start], batch[start:stop]

    for _, group in groupby(split_by_key(), itemgetter(0)):
        yield map(itemgetter(1), group)
