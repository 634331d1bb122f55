"""Encode token n-grams as 64-bit keys and count them in a corpus.

Tokens are the subwords of a public tokenizer, as in CCNet (Wenzek et al., 2020). This avoids out-of-vocabulary words
and lets an n-gram's ids be bit-packed into one collision-free key: a shift gives its context, and a mask its suffix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.batches import split_batches_by_bytes
from wardlens.llm.corpus import select_text_bytes
from wardlens.llm.storage import Store
from wardlens.llm.vocabularies import broadcast_encoder, vocabulary_size

# Name of the count column aggregated over all classes.
SHARED = "shared"
COMBINED_AT_ONCE = 4_000_000
# In a key, 0 is reserved for "no token", so n-grams of different orders never collide.
_START, _END, _FIRST_ID = 1, 2, 3


@dataclass(frozen=True)
class NgramSpec:
    """Defines how texts are encoded as n-gram keys.

    Each text is padded with leading start markers and one end marker, which is predicted like any other token.
    """

    tokenizer_path: str
    order: int
    n_ids: int

    @classmethod
    def of(cls, tokenizer_path: str, order: int) -> NgramSpec:
        """Create a spec for n-grams up to ``order``. Order 3 supports up to two million ids, order 4 up to 32,765."""
        spec = cls(tokenizer_path, order, vocabulary_size(tokenizer_path))
        if not 1 <= order <= 63 // spec.bits:
            raise ValueError(
                f"With {spec.n_ids} ids the order must be from 1 to {63 // spec.bits}"
            )
        return spec

    @property
    def bits(self) -> int:
        """The number of bits per token in a key."""
        return (self.n_ids - 1 + _FIRST_ID).bit_length()

    def mask(self, length: int) -> int:
        """Return the bitmask that selects the last ``length`` tokens of a key."""
        return (1 << self.bits * length) - 1

    def suffix(self, length: int) -> Column:
        """Return the last ``length`` tokens of the ``key`` column."""
        return F.col("key").bitwiseAND(self.mask(length))

    def start_keys(self) -> list[int]:
        """Return the keys of the non-empty contexts of a text's first token."""
        return [
            sum(_START << self.bits * i for i in range(length))
            for length in range(1, self.order)
        ]

    def keys(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the highest-order key ending at each token and end marker, and the texts' offsets into those keys."""
        tokens = np.insert(ids.astype(np.int64) + _FIRST_ID, offsets[1:], _END)
        keys = tokens.copy()
        offsets = offsets + np.arange(len(offsets))
        for distance in range(1, self.order):
            tokens = np.roll(tokens, 1)
            tokens[offsets[:-1]] = _START
            keys |= tokens << self.bits * distance
        return keys, offsets


def count_ngrams(
    documents: DataFrame,
    spec: NgramSpec,
    materialise: Store,
    classes: Sequence[str] = (),
    once_per_document: bool = False,
) -> list[DataFrame]:
    """Return one table per n-gram order, lowest first, with the overall and per-class counts of each ``key``.

    ``classes`` names boolean columns that partition the documents. For each class and for ``SHARED``, ``NAME_seen``
    is the occurrence count and ``NAME`` is the Kneser-Ney count: the occurrence count at the highest order, and the
    continuation count (number of distinct preceding tokens) at lower orders.
    """
    names = [*classes, SHARED]
    partial_counts = _preaggregate_counts(documents, spec, classes, once_per_document)
    sums = [
        F.sum(F.when(F.col("part") == i, F.col("n")).otherwise(0)).alias(name)
        for i, name in enumerate(classes)
    ]
    highest_order = materialise(
        partial_counts.groupBy("key")
        .agg(*sums, F.sum("n").alias(SHARED))
        .sortWithinPartitions("key")
    )
    tables = [highest_order.withColumns({seen(name): F.col(name) for name in names})]
    continuations = [F.count_if(F.col(name) > 0).alias(name) for name in names]
    occurrences = [F.sum(seen(name)).alias(seen(name)) for name in names]
    for order in range(spec.order - 1, 0, -1):
        tables.insert(
            0,
            materialise(
                tables[0]
                .groupBy(spec.suffix(order).alias("key"))
                .agg(*continuations, *occurrences)
            ),
        )
    return tables


def seen(name: str) -> str:
    """Return the name of a class's raw occurrence count column."""
    return f"{name}_seen"


def _preaggregate_counts(
    documents: DataFrame,
    spec: NgramSpec,
    classes: Sequence[str],
    once_per_document: bool,
) -> DataFrame:
    """Return partial counts ``n`` per ``key`` and class index ``part``, combined map-side over millions of tokens."""
    encoder = broadcast_encoder(documents.sparkSession, spec.tokenizer_path)

    def flush(buffers: dict[int, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        while buffers:
            class_id, arrays = buffers.popitem()
            keys, n = _count_keys(arrays := np.concatenate(arrays))
            yield from pa.table(
                {"key": keys, "part": np.full(len(n), class_id, np.int32), "n": n}
            ).to_batches(1 << 17)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers, n_buffered = {}, 0
        for batch in split_batches_by_bytes(batches):
            keys, offsets = spec.keys(*encoder().encode(batch["text"]))
            for class_id, doc_keys in zip(
                batch["part"].to_pylist(), np.split(keys, offsets[1:-1])
            ):
                buffers.setdefault(class_id, []).append(
                    _count_keys(doc_keys)[0] if once_per_document else doc_keys
                )
            if (n_buffered := n_buffered + len(keys)) >= COMBINED_AT_ONCE:
                yield from flush(buffers)
                n_buffered = 0
        yield from flush(buffers)

    class_id = F.coalesce(
        *(F.when(F.col(name), i) for i, name in enumerate(classes)), F.lit(0)
    ).alias("part")
    texts = select_text_bytes(
        documents.select("doc_id", "text", class_id), "part"
    ).select("part", "text")
    return texts.mapInArrow(count_partition, "key long, part int, n long")


def _count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and their counts. Sorts ``keys`` in place to avoid a copy."""
    keys.sort()
    run_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[run_starts], np.diff(run_starts, append=len(keys))
