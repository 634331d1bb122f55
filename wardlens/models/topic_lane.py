"""One lane's own copy of a topic model, as it makes its updates inside a task.

An update multiplies all counts by one factor and adds to those of its chunk's terms. So the lane keeps its counts as
they will stand at the wave's end, and one running factor gives them as they stand now. An update then reads and
writes only the rows of the terms that it touches, and a row that is set aside for a later leg needs no upkeep.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlens.functions.arrays import to_matrix
from wardlens.models.topic_inference import (
    BagsOfWords,
    infer_document_topics,
    compute_prior_stats,
)
from wardlens.models.topics import TopicParams

TRAINING_TOLERANCE = 1e-3
_MIN_PRIOR = 1e-4


@dataclass
class TopicWorker:
    """The updates of a wave have these ``rates``, and move toward ``scale`` times the expected counts of a chunk.

    ``topics`` and the ``known`` counts of the sorted ``terms`` are those at the wave's start. ``learned`` is what the
    lane has added to each term, and ``notes`` what it has added to each topic's total, then its evidence on the prior.
    """

    topics: TopicParams
    rates: Sequence[float]
    scale: float
    terms: pa.Array
    known: pa.Array
    learned: np.ndarray | None = None
    notes: np.ndarray | None = None

    def __post_init__(self) -> None:
        width = len(self.topics.prior)
        if self.learned is None:
            self.learned = np.zeros((len(self.terms), width), np.float32)
        if self.notes is None:
            self.notes = np.zeros((1 + 2 * len(self.rates)) * width)
        self.gained, self.evidence = self.notes[:width], self.notes[width:].reshape(
            -1, 2, width
        )

    def update(self, step: int, tokens: pa.ChunkedArray) -> None:
        """Learn from one chunk of documents."""
        touched = pc.list_flatten(tokens).unique().sort()
        rows = pc.index_in(touched, self.terms).to_numpy()
        bags = BagsOfWords.of(tokens, touched)
        left = compute_decay_factors(self.rates)
        weights = self._weights(rows, left[0], left[step])
        prior = update_prior(self.topics.prior, self.rates[:step], self.evidence[:step])
        for span in self.topics.spans().values():
            assigned = np.zeros(weights[:, span].shape)
            shares = infer_document_topics(
                bags, weights[:, span], prior[span], TRAINING_TOLERANCE, assigned
            )
            found = compute_prior_stats(shares[bags.lengths > 0], prior[span])
            self.evidence[step, 0, span], self.evidence[step, 1, span] = found
            assigned *= self.rates[step] * self.scale * left[step + 1]
            self.gained[span] += assigned.sum(axis=0)
            self.learned[rows, span] += assigned

    def _weights(
        self, rows: np.ndarray, left_from_start: float, left_from_now: float
    ) -> np.ndarray:
        """The present probability of some terms in each topic."""
        topics = self.topics
        if not topics.updates:
            return initialize_counts(topics, self.terms.take(rows).to_pylist()).astype(
                np.float32
            )
        totals = (left_from_start * topics.totals + self.gained) / left_from_now
        added, totals = np.float32(replace(topics, totals=totals).smoothing())
        counts = (
            left_from_start * to_matrix(self.known.take(rows), len(added))
            + self.learned[rows]
        )
        return (counts / left_from_now + added) / totals


def compute_decay_factors(rates: Sequence[float]) -> list[float]:
    """For each update, and for the end: the share of the counts before it that is left after all updates."""
    return [*np.cumprod(1 - np.array(rates[::-1]))[::-1].tolist(), 1.0]


def update_prior(
    prior: np.ndarray, rates: Sequence[float], evidence: np.ndarray
) -> np.ndarray:
    """The prior after some updates, each with its rate and its ``prior_evidence``."""
    for rate, (gain, base) in zip(rates, evidence):
        ratio = np.divide(gain, base, out=np.ones_like(prior), where=base > 0)
        prior = np.maximum(prior * (1 - rate + rate * ratio), _MIN_PRIOR)
    return prior


def initialize_counts(topics: TopicParams, terms: Sequence[str]) -> np.ndarray:
    """Nearly flat topics, told apart by a little noise that depends only on the term and the seed."""
    widest = max(topics.sizes)
    digests = b"".join(
        hashlib.shake_128(f"{topics.seed} {term}".encode()).digest(widest)
        for term in terms
    )
    noise = np.frombuffer(digests, np.uint8).reshape(-1, widest) / 255
    return 0.85 + 0.3 * noise[:, topics.labels()[1]]
