"""Helpers for Arrow batches in Spark tasks. *Offsets* are the n + 1 boundaries of n contiguous segments."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES = 2 << 20

Built = TypeVar("Built")


def broadcast_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Broadcast ``args`` of bounded size and return a getter that lazily caches ``factory(*args)`` per worker."""
    broadcast = spark.sparkContext.broadcast({"parts": args})

    def get_or_create() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["parts"])
        return broadcast.value["built"]

    return get_or_create


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def balanced_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices of similar total size, each at most ``target_size`` plus one item."""
    offsets = sizes_to_offsets(sizes)
    target_offsets = np.linspace(
        0, offsets[-1], offsets[-1] // target_size + 1, endpoint=False
    )
    bounds = np.unique(
        np.append(np.searchsorted(offsets, target_offsets), len(sizes))
    ).tolist()
    return map(slice, bounds, bounds[1:])


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``text`` to bound the size of a task's intermediate arrays."""
    for batch in batches:
        for row_slice in balanced_slices(
            np.diff(get_bytes_and_offsets(batch["text"])[1]), target_bytes
        ):
            yield batch[row_slice]


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array, which must not contain nulls."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets. This is the inverse of ``get_bytes_and_offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def replace_text_column(batch: pa.RecordBatch, **columns) -> pa.RecordBatch:
    """Return the batch with its ``text`` column replaced by ``columns``."""
    passthrough_columns = {
        name: batch[name] for name in batch.schema.names if name != "text"
    }
    return pa.record_batch(passthrough_columns | columns)
