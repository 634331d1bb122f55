"""Variational inference of topic shares for one block of documents, inside a task."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlens.functions.arrays import find_tokens

# Counting takes several arrays as long as the tokens, so a block is counted in parts of whole documents.
_TOKEN_COUNT_BATCH_SIZE = 100_000
# Documents are solved in batches of about this many (term, topic) cells, which fit the processor's cache.
_BATCH_CELLS = 150_000
# Below this a topic's pull is nil for all purposes, and computing it would only produce slow subnormals.
_MIN_SHARE = 0.03
# Less than the rounding of one occurrence. Most expected counts are this small, and as zeros they compress well.
_NEGLIGIBLE_COUNT = 1e-8


@dataclass(frozen=True)
class BagsOfWords:
    """A block's known terms, as runs of (term number, count) that start at each document's offset."""

    terms: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, tokens: pa.ChunkedArray, known: pa.Array) -> BagsOfWords:
        """Count the ``tokens`` of each document that occur in ``known``, numbered by their place there."""
        stride, parts = max(len(known), 1), []
        part_numbers = (
            np.cumsum(pc.list_value_length(tokens).to_numpy())
            // _TOKEN_COUNT_BATCH_SIZE
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(part_numbers)) + 1).tolist(), len(tokens)]
        ):
            documents, numbers = find_tokens(tokens[start:end], known)
            cells, counts = np.unique(documents * stride + numbers, return_counts=True)
            documents, numbers = np.divmod(cells, stride)
            parts.append(
                (
                    np.int32(numbers),
                    np.int32(counts),
                    np.bincount(documents, minlength=end - start),
                )
            )
        terms, counts, lengths = map(np.concatenate, zip(*parts))
        return cls(terms, counts, np.append(0, np.cumsum(lengths)))

    @property
    def lengths(self) -> np.ndarray:
        """Distinct known terms per document."""
        return np.diff(self.offsets)


def infer_document_topics(
    bags: BagsOfWords,
    term_weights: np.ndarray,
    prior: np.ndarray,
    tolerance: float,
    assigned=None,
) -> np.ndarray:
    """Dirichlet parameters of each document's topic shares, given each term's probability per topic.

    A document is iterated until a step moves no more than the share ``tolerance`` of its tokens between topics.
    The expected count of each term per topic is added to ``assigned``, if given. A document's result
    depends on its own counts alone: there is no random start, and its padding follows from its length.
    """
    dtype = term_weights.dtype
    n_topics = len(prior)
    lengths = bags.lengths
    prior = prior.astype(dtype)
    term_weights = term_weights / term_weights.max(axis=1, keepdims=True)
    shares = np.tile(prior, (len(lengths), 1))
    grain = 2 ** np.maximum(np.frexp(lengths)[1] - 3, 3)
    widths = -(-lengths // grain) * grain
    for width in np.unique(widths[widths > 0]):
        alike = np.flatnonzero(widths == width)
        size = max(1, _BATCH_CELLS // (width * n_topics))
        for batch in np.split(alike, range(size, len(alike), size)):
            filled = np.arange(width) < lengths[batch, None]
            cells = np.where(filled, bags.offsets[batch, None] + np.arange(width), 0)
            counts = (bags.counts[cells] * filled).astype(dtype)
            weights = term_weights[bags.terms[cells]]
            shares[batch] = _iterate_to_convergence(weights, counts, prior, tolerance)
            if assigned is not None:
                pull, ratio = _compute_update_factors(weights, counts, shares[batch])
                expected = weights * pull[:, None, :] * ratio[:, :, None]
                expected *= expected > _NEGLIGIBLE_COUNT
                for terms, document, length in zip(
                    bags.terms[cells], expected, lengths[batch]
                ):
                    assigned[terms[:length]] += document[:length]
    return shares


def _iterate_to_convergence(
    weights: np.ndarray, counts: np.ndarray, prior: np.ndarray, tolerance: float
) -> np.ndarray:
    n_tokens = counts.sum(axis=1)
    current = prior + n_tokens[:, None] / len(prior)
    limit = 2 * tolerance * n_tokens
    settled, rows, moving = (
        np.empty_like(current),
        np.arange(len(counts)),
        np.ones(len(counts), bool),
    )
    while len(rows):
        pull, ratio = _compute_update_factors(weights, counts, current)
        before = current
        current = prior + pull * (ratio[:, None, :] @ weights)[:, 0]
        stopping = moving & ~(np.abs(current - before).sum(axis=1) > limit)
        if stopping.any():
            settled[rows[stopping]] = current[stopping]
            moving &= ~stopping
            # Dropping finished documents costs about as much as a step, so it waits until they are half.
            if 2 * moving.sum() <= len(rows):
                arrays = (weights, counts, current, limit, rows, moving)
                weights, counts, current, limit, rows, moving = [
                    array[moving] for array in arrays
                ]
    return settled


def _compute_update_factors(
    weights: np.ndarray, counts: np.ndarray, shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """How strongly each topic draws a document's tokens, and each term's count over its total draw."""
    pull = np.exp(digamma(np.maximum(shares, _MIN_SHARE)))
    return pull, counts / (weights @ pull[:, :, None])[:, :, 0]


def digamma(x: np.ndarray) -> np.ndarray:
    """The digamma function of positive values, to about six digits."""
    y = x + 3
    r = 1 / (y * y)
    return (
        np.log(y)
        - 0.5 / y
        - r * (1 / 12 - r * (1 / 120 - r / 252))
        - 1 / x
        - 1 / (x + 1)
        - 1 / (x + 2)
    )


def compute_prior_stats(
    shares: np.ndarray, prior: np.ndarray
) -> tuple[np.ndarray, float]:
    """Numerators and denominator of the fixed-point update of a Dirichlet prior (Minka, 2000)."""
    shares = shares.astype(float)
    per_topic = np.maximum(digamma(shares) - digamma(prior), 0).sum(axis=0)
    return per_topic, float((digamma(shares.sum(axis=1)) - digamma(prior.sum())).sum())
