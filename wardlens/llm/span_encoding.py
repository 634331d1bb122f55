"""Batch tokenisation with span-level caching.

A *safe boundary* is a position where a text can be split without changing its tokens. The *spans* between these
boundaries are mostly single words, which repeat, so each distinct span is encoded once and cached.
Splitting also avoids passing a very long text to the tokenizer as a single input.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlens.llm.batches import (
    balanced_slices,
    binary_array,
    get_bytes_and_offsets,
    segment_sums,
)
from wardlens.llm.span_memory import SpanCache

CALL_BYTES = 1 << 17
_ID_BYTES = 4


class SpanEncoder(ABC):
    """Base encoder for binary arrays of UTF-8 texts. Subclasses define safe boundaries and how to encode spans."""

    def __init__(self, vocab_size: int):
        self.n_ids = vocab_size
        self._memory = SpanCache()

    def prepare(self, texts: pa.Array) -> pa.Array:
        """Preprocess whole texts before they are split into spans."""
        return texts

    @abstractmethod
    def safe_boundaries(self, data: np.ndarray) -> np.ndarray:
        """Return a per-byte mask that is true where splitting before the byte leaves the tokens unchanged."""

    @abstractmethod
    def encode_spans(self, spans: list[str]) -> Iterable[Sequence[int]]:
        """Return the token ids of each span. The input spans are distinct and sorted."""

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text without materializing its token ids."""
        packed_ids, span_indices, offsets = self._spans(texts)
        return (
            segment_sums(
                np.diff(get_bytes_and_offsets(packed_ids)[1])[span_indices], offsets
            )
            // _ID_BYTES
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        packed_ids, span_indices, offsets = self._spans(texts)
        data, span_offsets = get_bytes_and_offsets(packed_ids.take(span_indices))
        return data.view(np.int32), span_offsets[offsets] // _ID_BYTES

    def _spans(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the packed token ids of the distinct spans, each span's index into them, and per-text span offsets."""
        data, text_offsets = get_bytes_and_offsets(self.prepare(texts))
        is_boundary = np.append(self.safe_boundaries(data), True)
        is_boundary[text_offsets] = True
        span_offsets = np.flatnonzero(is_boundary)
        spans = binary_array(data, span_offsets).dictionary_encode()
        packed_ids, positions = self._packed_ids(spans.dictionary)
        return (
            packed_ids,
            positions[spans.indices.to_numpy()],
            np.searchsorted(span_offsets, text_offsets),
        )

    def _packed_ids(self, spans: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return packed token ids (cached first, then newly encoded) and each distinct span's index into them."""
        cached_ids, is_cached = self._memory.recall(spans)
        miss_indices = np.flatnonzero(~is_cached)
        miss_indices = miss_indices[
            pc.sort_indices(spans.take(miss_indices)).to_numpy()
        ]
        uncached_spans = spans.take(miss_indices)
        id_chunks = [cached_ids]
        for batch_slice in balanced_slices(
            pc.binary_length(uncached_spans).to_numpy(), CALL_BYTES
        ):
            texts = [
                span.decode(errors="replace")
                for span in uncached_spans[batch_slice].to_numpy(zero_copy_only=False)
            ]
            ids = pa.array(list(self.encode_spans(texts)), pa.large_list(pa.int32()))
            id_chunks.append(
                binary_array(ids.values.to_numpy(), _ID_BYTES * ids.offsets.to_numpy())
            )
            self._memory.remember(uncached_spans[batch_slice], id_chunks[-1])
        positions = np.arange(len(spans))
        positions[miss_indices] = len(spans) + np.arange(len(miss_indices))
        return pa.concat_arrays(id_chunks), positions
