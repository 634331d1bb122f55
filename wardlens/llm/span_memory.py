"""A bounded cache from text spans to token ids, with vectorized batch lookups.

The cache only affects performance. Keys are compared byte for byte, and spans that do not fit are re-encoded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlens.llm.batches import binary_array, get_bytes_and_offsets, segment_sums

MAX_SPANS = 1_500_000
MAX_SPAN_BYTES = 48
# Sizes each of the two buffers: one for span bytes and one for token ids.
_POOL_BYTES_PER_SPAN = 20
_SLOTS_PER_SPAN = 2


class SpanCache:
    """A hash table with two candidate slots per span. Entry 0 is the empty span and marks a free slot."""

    def __init__(self) -> None:
        self._factors = np.random.default_rng(0).integers(1 << 62, size=MAX_SPAN_BYTES)
        self._slots = np.zeros(_SLOTS_PER_SPAN * MAX_SPANS, np.int32)
        self._pools = np.zeros((2, _POOL_BYTES_PER_SPAN * MAX_SPANS), np.uint8)
        self._offsets = np.zeros((2, MAX_SPANS + 1), np.int64)
        self._n_entries = 1

    def recall(self, spans: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each span's packed token ids and a cache hit mask. The ids are empty on a cache miss."""
        cached_spans, cached_ids = map(
            binary_array, self._pools, self._offsets[:, : self._n_entries + 1]
        )
        entries = np.zeros(len(spans), np.int32)
        for candidates in self._slots[self._slots_of(spans)]:
            is_match = pc.equal(cached_spans.take(candidates), spans).to_numpy(
                zero_copy_only=False
            )
            entries[is_match] = candidates[is_match]
        return cached_ids.take(entries), entries > 0

    def remember(self, spans: pa.Array, ids: pa.Array) -> None:
        """Cache the spans of at most ``MAX_SPAN_BYTES`` that have a free slot.

        If the cache is full, evict its newest entries instead, since frequent spans tend to be seen early.
        """
        primary_slots, secondary_slots = self._slots_of(spans)
        slots = np.where(
            self._slots[primary_slots] == 0, primary_slots, secondary_slots
        )
        insert_indices = np.flatnonzero(
            (self._slots[slots] == 0)
            & (pc.binary_length(spans).to_numpy() <= MAX_SPAN_BYTES)
        )
        new_buffers = [
            get_bytes_and_offsets(values.take(insert_indices))
            for values in (spans, ids)
        ]
        start = self._n_entries
        end = self._n_entries + len(insert_indices)
        if (
            end > MAX_SPANS
            or max(self._offsets[:, start] + [len(data) for data, _ in new_buffers])
            > self._pools.shape[1]
        ):
            self._n_entries -= self._n_entries // 4
            self._slots[self._slots >= self._n_entries] = 0
            return
        for pool, pool_offsets, (data, offsets) in zip(
            self._pools, self._offsets, new_buffers
        ):
            pool_offsets[start : end + 1] = pool_offsets[start] + offsets
            pool[pool_offsets[start] : pool_offsets[end]] = data
        self._slots[slots[insert_indices]], self._n_entries = np.arange(start, end), end

    def _slots_of(self, spans: pa.Array) -> np.ndarray:
        data, offsets = get_bytes_and_offsets(pc.binary_slice(spans, 0, MAX_SPAN_BYTES))
        byte_positions = np.arange(len(data)) - np.repeat(
            offsets[:-1], np.diff(offsets)
        )
        hashes = segment_sums(data * self._factors[byte_positions], offsets)
        return np.stack([hashes >> 8, hashes >> 36]) % len(self._slots)
