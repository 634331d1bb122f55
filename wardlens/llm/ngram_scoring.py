"""Compute document log-likelihoods under n-gram models of any size, using a partitioned join with the weights table.

Each document's n-grams are counted and joined with the model on their key, so no task loads more than its partition
of the model. Two bounded-size broadcasts keep that join small without changing its result:

- the *hot* (most frequent) n-grams would skew the join, so they are looked up map-side;
- a bitmap of the remaining *cold* keys filters out most unseen n-grams before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.batches import (
    split_batches_by_bytes,
    broadcast_per_worker,
    segment_sums,
    replace_text_column,
)
from wardlens.llm.corpus import IDENTITY_COLUMNS, select_text_bytes
from wardlens.llm.kneser_ney import WEIGHT_RESOLUTION, NgramModels
from wardlens.llm.storage import freeing_shuffles, scratch
from wardlens.llm.vocabularies import broadcast_encoder

MAX_HOT_NGRAMS = 4_000_000
FETCHED_AT_ONCE = 500_000
MAX_BITMAP_BITS = 1 << 28
BITS_PER_COLD_NGRAM = 12
SCORING_BATCH_BYTES = 1 << 19
_STEPS_PER_DOUBLING = 16
_MAX_REPEATS_PER_ARRAY = 10_000


def compute_log_likelihoods(
    documents: DataFrame, models: NgramModels, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each row's identity, ``extra_cols``, ``n_tokens`` (end marker included) and per-model log-likelihood."""
    spec = models.ngrams
    names = models.names
    weights = models.weights
    constants = weights.where(F.col("key").isin([0, *spec.start_keys()])).collect()
    has_nonzero_weight = F.greatest(F.lit(0), *map(F.abs, names)) > 0
    hot, cold, n_hot, n_cold = _split_hot_cold(weights.where(has_nonzero_weight))
    partial_scores = _look_up_hot_ngrams(
        select_text_bytes(documents, *extra_cols),
        models,
        _build_hot_table_arrays(hot, names, n_hot),
        _bitmap(cold, n_cold),
    )
    group_cols = [*IDENTITY_COLUMNS, *extra_cols]

    # Document summary rows need no weight. A negative salted key spreads them across partitions and never matches.
    salted_key = F.xxhash64(*IDENTITY_COLUMNS).bitwiseOR(F.lit(-(1 << 63)))
    totals = (
        partial_scores.withColumn(
            "key", F.when(F.col("key") > 0, F.col("key")).otherwise(salted_key)
        )
        .join(cold.select("key", F.struct(*names).alias("weight")), "key", "left")
        .where((F.col("key") < 0) | F.col("weight").isNotNull())
        .groupBy(group_cols)
        .agg(
            F.count_if(F.col("key") < 0).alias("n_rows"),
            F.max(F.when(F.col("key") < 0, F.col("n"))).alias("n_tokens"),
            *(
                F.sum(F.coalesce(F.col("n") * F.col("weight")[name], name)).alias(name)
                for name in names
            ),
        )
    )

    def log_likelihood(name: str) -> Column:
        per_token = sum(row[name] for row in constants if row.key == 0)
        per_text = sum(row[name] for row in constants if row.key != 0)
        matched_weight = F.call_function("div", F.col(name), F.col("n_rows"))
        return (
            (matched_weight + per_text + per_token * F.col("n_tokens"))
            * WEIGHT_RESOLUTION
        ).alias(name)

    return _restore_duplicate_rows(totals).select(
        *group_cols, "n_tokens", *map(log_likelihood, names)
    )


def _split_hot_cold(weights: DataFrame) -> tuple[DataFrame, DataFrame, int, int]:
    """Return the hot and cold n-grams and their row counts. An n-gram seen only once is never hot."""
    tiebreaker = F.pmod(F.xxhash64("key"), F.lit(1024)) / 1024
    freq_bin = F.floor(
        _STEPS_PER_DOUBLING * F.log2(F.greatest(F.col("seen") + tiebreaker, F.lit(1)))
    )
    histogram = dict(weights.groupBy(freq_bin).count().collect())
    cutoff = _STEPS_PER_DOUBLING
    while (
        n_hot := sum(n for bin_id, n in histogram.items() if bin_id >= cutoff)
    ) > MAX_HOT_NGRAMS:
        cutoff += 1
    return (
        weights.where(freq_bin >= cutoff),
        weights.where(freq_bin < cutoff),
        n_hot,
        sum(histogram.values()) - n_hot,
    )


def _build_hot_table_arrays(
    hot: DataFrame, names: Sequence[str], n_hot: int
) -> list[np.ndarray]:
    """Collect the hash table's key and weight arrays in bucket order, each ending in a zero sentinel.

    The bucket index is built separately by ``_NgramLookup``.
    """
    columns = [
        np.zeros(n_hot + 1, dtype) for dtype in [np.int64, *[np.int32] * len(names)]
    ]
    n_buckets, offset = _largest_prime_up_to(n_hot), 0
    with scratch(hot.sparkSession) as materialise:
        hot = materialise(hot.select("key", *names))
        for start in range(0, n_buckets, FETCHED_AT_ONCE):
            chunk = hot.where(
                (F.col("key") % n_buckets).between(start, start + FETCHED_AT_ONCE - 1)
            ).toArrow()
            order = np.argsort(chunk["key"].to_numpy() % n_buckets)
            for column, values in zip(columns, chunk.columns):
                column[offset : offset + len(chunk)] = values.to_numpy()[order]
            offset += len(chunk)
    return columns


def _bitmap(cold: DataFrame, n_cold: int) -> np.ndarray:
    words = np.zeros(
        min(MAX_BITMAP_BITS, BITS_PER_COLD_NGRAM * n_cold) // 64 + 1, "<i8"
    )
    bits = cold.select(
        (F.col("key") % _largest_prime_up_to(64 * len(words))).alias("bit")
    )
    with freeing_shuffles(cold.sparkSession):
        masks = (
            bits.groupBy(F.shiftright("bit", 6))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")))
            .toArrow()
        )
    words[masks[0].to_numpy()] = masks[1].to_numpy()
    return words.view(np.uint8)


def _look_up_hot_ngrams(
    texts: DataFrame, models: NgramModels, hot: list[np.ndarray], bitmap: np.ndarray
) -> DataFrame:
    """Sum hot n-gram weights map-side and emit the candidate cold keys.

    Each document produces a summary row with key 0, its token count ``n`` and its hot weight sums, plus one row per
    candidate cold ``key``.
    """
    spec = models.ngrams
    names = models.names
    spark = texts.sparkSession
    encoder = broadcast_encoder(spark, spec.tokenizer_path)
    lookup = broadcast_per_worker(spark, _NgramLookup, hot, bitmap)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, SCORING_BATCH_BYTES):
            highest_order_keys, offsets = spec.keys(*encoder().encode(batch["text"]))
            sums = np.zeros((len(names), len(batch)), np.int64)
            for order in range(1, spec.order + 1):
                keys = highest_order_keys & spec.mask(order)
                slots = lookup().hot_slots(keys)
                sums += [
                    segment_sums(weights[slots], offsets)
                    for weights in lookup().hot_weights
                ]
                misses = np.flatnonzero(slots < 0)
                misses = misses[lookup().may_be_cold(keys[misses])]
                rows, keys, n = _count_row_key_pairs(
                    np.searchsorted(offsets, misses, "right") - 1, keys[misses]
                )
                zero_sums = dict.fromkeys(names, np.zeros_like(n))
                yield replace_text_column(
                    batch.drop_columns("text").take(rows), key=keys, n=n, **zero_sums
                )
            yield replace_text_column(
                batch,
                key=np.zeros_like(sums[0]),
                n=np.diff(offsets),
                **dict(zip(names, sums)),
            )

    added_fields = ", ".join(f"{name} long" for name in ["key", "n", *names])
    return texts.mapInArrow(
        score_partition, f"{texts.drop('text').schema.toDDL()}, {added_fields}"
    )


def _count_row_key_pairs(rows: np.ndarray, keys: np.ndarray) -> list[np.ndarray]:
    """Return the distinct (row, key) pairs and their counts."""
    pairs = pa.table({"row": rows, "key": keys}).group_by(
        ["row", "key"], use_threads=False
    )
    return [
        column.to_numpy() for column in pairs.aggregate([([], "count_all")]).columns
    ]


class _NgramLookup:
    """Worker-side model lookup: a hash table of the hot n-grams and a bitmap of the cold ones."""

    def __init__(self, hot: list[np.ndarray], bitmap: np.ndarray):
        self._keys, *self.hot_weights = hot
        self._bitmap = bitmap
        self._n_bits = _largest_prime_up_to(8 * len(bitmap))
        self._n_buckets = _largest_prime_up_to(len(self._keys) - 1)
        self._starts = np.zeros(self._n_buckets + 1, np.int32)
        for keys in np.array_split(self._keys[:-1], 16):
            np.add.at(self._starts, keys % self._n_buckets + 1, np.int32(1))
        np.cumsum(self._starts, out=self._starts)

    def hot_slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index in the ``hot_weights`` arrays, or -1 (the zero-weight sentinel) if it is not hot."""
        buckets = keys - keys // self._n_buckets * self._n_buckets
        slots = self._starts[buckets].astype(np.intp)
        pending = np.flatnonzero(self._keys[slots] != keys)
        while len(pending):
            probes = slots[pending] + 1
            in_bucket = probes < self._starts[buckets[pending] + 1]
            slots[pending] = probes = np.where(in_bucket, probes, -1)
            pending = pending[in_bucket & (self._keys[probes] != keys[pending])]
        return slots

    def may_be_cold(self, keys: np.ndarray) -> np.ndarray:
        """Test keys against the cold bitmap. Occasional false positives are possible; false negatives are not."""
        bits = keys % self._n_bits
        return (self._bitmap[bits >> 3] >> (bits & 7) & 1).astype(bool)


def _largest_prime_up_to(size: int) -> int:
    """Return the largest prime up to ``size``, or 2. A prime modulus makes the hash depend on all tokens of a key."""
    return next(
        (n for n in range(size, 2, -1) if np.all(n % np.arange(2, int(n**0.5) + 1))), 2
    )


def _restore_duplicate_rows(totals: DataFrame) -> DataFrame:
    """Restore the duplicate rows collapsed by aggregation, exploding in two stages to bound array size."""
    step = F.lit(_MAX_REPEATS_PER_ARRAY)
    chunks = totals.withColumn("first", F.explode(F.sequence(F.lit(1), "n_rows", step)))
    return chunks.withColumn(
        "copy",
        F.explode(F.sequence("first", F.least(F.col("first") + step - 1, "n_rows"))),
    )
