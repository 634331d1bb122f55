"""Toxicity scoring with two Kneser-Ney language models, one for toxic and one for ordinary text.

Toxic text largely overlaps with ordinary text and is much scarcer. Two independently fitted models would differ mainly
through sampling noise in rare n-grams and topics. Each class therefore interpolates its own n-gram count with the
*shared* count, pooled over both classes. The class count is weighted by a *confidence* that grows with statistical
significance: zero for one occurrence, low for two, and close to 1 for ten. A rare n-gram also inherits the confidence
of its backoff n-gram. Only n-grams overrepresented in toxic text gain confidence, so harmless words cannot offset
insults.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wardlens.functions.numeric import sigmoid
from wardlens.llm.batches import split_batches_by_bytes, replace_text_column
from wardlens.llm.corpus import IDENTITY_SCHEMA, select_text_bytes
from wardlens.llm.kneser_ney import NgramModels, fit_kneser_ney
from wardlens.llm.ngram_scoring import compute_log_likelihoods
from wardlens.llm.ngrams import SHARED, NgramSpec, count_ngrams, seen
from wardlens.llm.storage import Store, broadcast_if_small, scratch
from wardlens.llm.words import shingle_hashes

CLASSES = ("toxic", "ordinary")
# Confidence is quantised to this many steps between 0 and 1. Most n-grams round to 0 and need no lookup.
CONFIDENCE_LEVELS = 64
NEAR_DUPLICATE_SIMILARITY = 0.8
# Near-duplicate candidates are found by MinHash LSH over word shingles, with two hashes per band.
_BANDS, _SHINGLE_WORDS = 3, 5


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models, the prior log-odds of toxicity, and the mean training document length."""

    language_models: NgramModels
    prior_log_odds: float
    typical_length: float


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    tokenizer_path: str,
    order: int = 3,
    min_ratio: float = 3.0,
    evidence_midpoint: float = 7.0,
    copy_similarity: float | None = NEAR_DUPLICATE_SIMILARITY,
    path: str | None = None,
) -> ToxicityModel:
    """Fit a model on all documents whose ``doc_id`` has a ``toxic`` label of 0 or 1. Conflicting labels resolve to 1.

    An n-gram's *evidence* is the log-likelihood ratio against the null hypothesis that it is at most ``min_ratio``
    times as frequent in toxic text. Its confidence is ``sigmoid(evidence - evidence_midpoint)``. Each n-gram is counted
    once per document. If either class is missing, the two models are identical.

    By default, exact and near duplicates are removed within each class. Near duplicates are texts whose five-word
    shingles have a Jaccard similarity of at least ``copy_similarity``. Pass None to train on every labelled row.
    """
    ngram_spec = NgramSpec.of(tokenizer_path, order)
    with scratch(documents.sparkSession) as store:
        valid_labels = labels.where(F.col("toxic").cast("int").isin(0, 1))
        labels = store(
            valid_labels.groupBy("doc_id").agg(
                F.max(F.col("toxic").cast("boolean")).alias("toxic")
            )
        )
        # The labelled texts are the largest intermediate table, so release them as soon as the n-grams are counted.
        with scratch(documents.sparkSession) as temp_store:
            training = temp_store(
                documents.select("doc_id", "text").join(
                    broadcast_if_small(labels), "doc_id"
                )
            )
            selected = (
                training
                if copy_similarity is None
                else temp_store(
                    _deduplicate_labelled(training, copy_similarity, temp_store)
                )
            )
            n_documents, n_toxic = selected.select(
                F.count("*"), F.count_if("toxic")
            ).first()
            if selected is not training:
                training = training.join(
                    broadcast_if_small(selected), ["doc_id", "toxic"]
                )
            training = training.withColumn("ordinary", ~F.col("toxic"))
            counts = count_ngrams(
                training, ngram_spec, store, CLASSES, once_per_document=True
            )

        totals = _collect_totals(counts)
        counts = _interpolate_class_counts(
            counts,
            totals,
            ngram_spec,
            _confidence_weight(totals[-1], min_ratio, evidence_midpoint),
            store,
        )
        return ToxicityModel(
            fit_kneser_ney(counts, ngram_spec, CLASSES, store, path),
            math.log((n_toxic + 1) / (n_documents - n_toxic + 1)),
            totals[-1][SHARED] / max(n_documents, 1),
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's ``n_tokens``, ``log_ratio`` (toxic minus ordinary log-likelihood per token) and ``score``.

    The score, from 0 to 1, is the probability of toxicity that the two models would assign to a document of typical
    length with the same per-token ratio. It depends only on the text, so identical texts get identical scores.

    A null or empty text is scored on its end-of-text token, and long texts are not truncated. Every row is scored
    regardless of its id, extra columns are ignored, and an empty input returns no rows.
    """
    # Log-likelihoods are sums of weights, so subtracting first sends only one weight column through the join.
    models = model.language_models
    weight_diffs = models.weights.select(
        "key", "seen", (F.col("toxic") - F.col("ordinary")).alias("log_ratio")
    )
    log_odds = model.prior_log_odds + model.typical_length * F.col("log_ratio")
    return (
        compute_log_likelihoods(documents, replace(models, weights=weight_diffs))
        .withColumn("log_ratio", F.col("log_ratio") / F.col("n_tokens"))
        .withColumn("score", 1 / (1 + F.exp(-log_odds)))
    )


def _deduplicate_labelled(
    labelled: DataFrame, min_similarity: float, store: Store
) -> DataFrame:
    """Remove exact and verified near duplicates within each class, returning ``doc_id`` and ``toxic``.

    Identical texts keep the smallest id. Each text is compared with the lowest-hash text in each of its LSH buckets.
    """
    permutations = (
        np.random.default_rng(0).integers(
            1 << 63, size=(2 * _BANDS, 1), dtype=np.uint64
        )
        * 2
        + 1
    )

    def compute_signatures(text: bytes) -> np.ndarray:
        min_hashes = np.full(2 * _BANDS, np.iinfo(np.uint64).max, np.uint64)
        for hashes in shingle_hashes(text, _SHINGLE_WORDS):
            min_hashes = np.minimum(min_hashes, (permutations * hashes).min(axis=1))
        return (min_hashes[:_BANDS] * permutations[0] + min_hashes[_BANDS:]).view(
            np.int64
        )

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            yield replace_text_column(
                batch,
                signatures=list(map(compute_signatures, batch["text"].to_pylist())),
            )

    signatures = store(
        select_text_bytes(labelled, "toxic")
        .mapInArrow(
            add_signatures, f"{IDENTITY_SCHEMA}, toxic boolean, signatures array<long>"
        )
        .groupBy("toxic", "text_hash", "signatures")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    bucket_keys = ["toxic", "band", "signature"]
    banded = signatures.select(
        "toxic", "text_hash", F.posexplode("signatures").alias("band", "signature")
    )
    representatives = store(
        banded.groupBy(bucket_keys)
        .agg(F.min("text_hash").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    collisions = banded.join(broadcast_if_small(representatives), bucket_keys).where(
        F.col("text_hash") != F.col("first")
    )
    candidates = store(collisions.select("toxic", "text_hash", "first").distinct())
    duplicates = store(
        _verify_near_duplicates(candidates, labelled, min_similarity, store)
    )
    return (
        signatures.join(
            broadcast_if_small(duplicates), ["toxic", "text_hash"], "left_anti"
        )
        .select("doc_id", "toxic")
        .distinct()
    )


def _verify_near_duplicates(
    candidates: DataFrame, labelled: DataFrame, min_similarity: float, store: Store
) -> DataFrame:
    """Return ``toxic`` and ``text_hash`` of ``candidates`` that are near duplicates of the text with hash ``first``."""

    def filter_by_similarity(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similarities = [
                _jaccard_similarity(left.as_py(), right.as_py())
                for left, right in zip(batch["text"], batch["first_text"])
            ]
            yield batch.select(["toxic", "text_hash"]).filter(
                np.array(similarities) >= min_similarity
            )

    candidate_hashes = store(
        candidates.select(
            F.explode(F.array("text_hash", "first")).alias("text_hash")
        ).distinct()
    )
    texts = store(
        select_text_bytes(labelled)
        .join(broadcast_if_small(candidate_hashes), "text_hash")
        .select("text_hash", "text")
        .distinct()
    )
    return (
        candidates.join(texts, "text_hash")
        .join(texts.toDF("first", "first_text"), "first")
        .mapInArrow(filter_by_similarity, "toxic boolean, text_hash long")
    )


def _jaccard_similarity(left: bytes, right: bytes) -> float:
    """Return the Jaccard similarity of two full texts' word shingles, or 1 if neither contains a word."""

    def unique_shingles(text: bytes) -> np.ndarray:
        return np.unique(
            np.concatenate(
                [np.zeros(0, np.uint64), *shingle_hashes(text, _SHINGLE_WORDS)]
            )
        )

    left_shingles = unique_shingles(left)
    right_shingles = unique_shingles(right)
    n_intersection = len(
        np.intersect1d(left_shingles, right_shingles, assume_unique=True)
    )
    n_union = len(left_shingles) + len(right_shingles) - n_intersection
    return n_intersection / n_union if n_union else 1.0


def _collect_totals(counts: Sequence[DataFrame]) -> list[Row]:
    sums = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in (*CLASSES, SHARED)
    ]
    table_totals = (
        table.select(F.lit(i).alias("table"), *sums) for i, table in enumerate(counts)
    )
    return sorted(reduce(DataFrame.union, table_totals).collect())


def _confidence_weight(
    class_totals: Row, min_ratio: float, evidence_midpoint: float
) -> Column:
    """Compute an n-gram's confidence from a one-sided binomial test on the toxic fraction of its occurrences."""
    if not class_totals.toxic or not class_totals.ordinary:
        return F.lit(0.0)
    expected_rate = (
        min_ratio
        * class_totals.toxic
        / (min_ratio * class_totals.toxic + class_totals.ordinary)
    )
    n_toxic, n_ordinary, n_total = (F.col(seen(name)) for name in (*CLASSES, SHARED))

    def log_ratio_term(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    evidence = log_ratio_term(n_toxic, n_total * expected_rate) + log_ratio_term(
        n_ordinary, n_total * (1 - expected_rate)
    )
    confidence = (
        F.rint(CONFIDENCE_LEVELS * sigmoid(evidence - evidence_midpoint))
        / CONFIDENCE_LEVELS
    )
    return F.when(n_toxic > n_total * expected_rate, confidence).otherwise(0.0)


def _interpolate_class_counts(
    counts: Sequence[DataFrame],
    totals: Sequence[Row],
    ngram_spec: NgramSpec,
    base_confidence: Column,
    store: Store,
) -> list[DataFrame]:
    """Rescale each class's counts to the shared total, then interpolate them with the shared counts."""
    tables, confidence = [], F.col("trust")
    for order, (table, total) in enumerate(zip(counts, totals), 1):
        table = table.withColumn("trust", base_confidence)
        if tables:
            backoff = store(
                tables[-1]
                .where(confidence > 0)
                .select("key", "trust")
                .toDF("shorter", "inherited")
            )
            table = table.join(
                broadcast_if_small(backoff),
                ngram_spec.suffix(order - 1) == F.col("shorter"),
                "left",
            )
            table = table.withColumn("trust", F.greatest("trust", "inherited"))
        scaled = {
            name: F.col(name) * (total[SHARED] / max(total[name], 1))
            for name in CLASSES
        }
        interpolated = {
            name: confidence * count + (1 - confidence) * F.col(SHARED)
            for name, count in scaled.items()
        }
        tables.append(table.withColumns(interpolated))
    return tables
