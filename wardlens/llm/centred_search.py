"""Task-local random-projection LSH for a tile of tightly clustered vectors.

Hyperplanes through the origin rarely separate such vectors. Mean-centring spreads them out, so each pass hashes the
centred vectors and verifies candidate pairs on the originals. Centring also widens the angle between a matching pair,
especially near the centroid, so the number of passes for each vector depends on its distance from the centroid.
Vectors fall back to all-pairs comparison when that is cheaper than the passes they need, and buckets that still exceed
the window are searched recursively around their own centroid.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from wardlens.llm.components import spanning_edges

WINDOW_SIZE = 24
# Upper bound on the probability that one series of passes misses a given matching pair.
MISS_PROBABILITY = 0.001
_MAX_CELLS_PER_BATCH = 1 << 22


class CentredSearch:
    """Merges the components, identified by ``roots``, of unit vectors with cosine similarity >= ``threshold``."""

    def __init__(
        self, unit_vectors: np.ndarray, roots: np.ndarray, threshold: float, seed: int
    ):
        self.units = unit_vectors
        self.threshold = threshold
        self.rng = np.random.default_rng(seed)
        self.names, self.parts = np.unique(roots, return_inverse=True)
        self.leaders = np.arange(len(self.names))
        self.n_compared = 0

    def edges(self) -> pa.RecordBatch:
        """Run the search and return a minimal set of edges connecting the roots of matching vectors."""
        self._search(np.arange(len(self.units)))
        return spanning_edges(self.names, self.names[self.leaders])

    def _search(self, rows: np.ndarray) -> None:
        centred = self.units[rows] - self.units[rows].mean(axis=0)
        n_bits = max(2, math.ceil(math.log2(1.5 * len(rows) / WINDOW_SIZE)))
        required_passes = self._passes_needed(np.linalg.norm(centred, axis=1), n_bits)
        n_passes = self._cheapest_number(rows, required_passes)
        self._compare_whole(rows[required_passes > n_passes])
        for pass_index in range(n_passes):
            planes = self.rng.standard_normal((centred.shape[1], n_bits))
            planes = np.linalg.qr(planes)[0] if n_bits <= len(planes) else planes
            hashes = ((centred @ planes > 0) @ (1 << np.arange(n_bits)))[
                required_passes > pass_index
            ]
            sorted_rows = rows[required_passes > pass_index][
                np.argsort(hashes, kind="stable")
            ]
            self._compare_windows(sorted_rows)
            sizes = np.bincount(hashes)
            for end, size in zip(
                np.cumsum(sizes)[sizes > WINDOW_SIZE + 1],
                sizes[sizes > WINDOW_SIZE + 1],
            ):
                should_recurse = 20 * WINDOW_SIZE < size <= len(rows) / 2
                (self._search if should_recurse else self._compare_whole)(
                    sorted_rows[end - size : end]
                )

    def _passes_needed(self, distances: np.ndarray, n_bits: int) -> np.ndarray:
        """Return the passes each vector needs, using the angle its match radius subtends at the centroid as a bound."""
        match_radius = math.sqrt(2 - 2 * self.threshold) + 1e-7
        collision_prob = (
            1 - np.arcsin(match_radius / np.maximum(distances, match_radius)) / math.pi
        ) ** n_bits
        return np.where(
            distances > match_radius,
            np.ceil(math.log(MISS_PROBABILITY) / np.log1p(-collision_prob)),
            math.inf,
        )

    def _cheapest_number(self, rows: np.ndarray, required_passes: np.ndarray) -> int:
        """Choose the pass count that minimises comparisons, including the all-pairs fallback for vectors needing more."""
        is_outside = self._is_outside_largest(rows)

        def estimate_cost(n_passes: float) -> float:
            n_remaining = (required_passes > n_passes).sum()
            n_outside = (required_passes[is_outside] > n_passes).sum()
            return WINDOW_SIZE * np.minimum(
                required_passes, n_passes
            ).sum() + n_outside * (n_remaining - n_outside / 2)

        candidates = np.quantile(
            required_passes, [0.25, 0.5, 0.7, 0.8, 0.9, 0.95, 0.99, 1], method="lower"
        )
        return int(min([0, *candidates[np.isfinite(candidates)]], key=estimate_cost))

    def _compare_windows(self, sorted_rows: np.ndarray) -> None:
        """Compare each vector with the next ``WINDOW_SIZE`` using block matrix products, wrapping around at the end."""
        n_blocks = math.ceil(len(sorted_rows) / WINDOW_SIZE)
        rows = np.resize(sorted_rows, (n_blocks + 1) * WINDOW_SIZE)
        unit_vectors = self.units[rows]
        windows = np.lib.stride_tricks.sliding_window_view(
            unit_vectors, 2 * WINDOW_SIZE, axis=0
        )[::WINDOW_SIZE]
        is_match = (
            unit_vectors[:-WINDOW_SIZE].reshape(n_blocks, WINDOW_SIZE, -1) @ windows
            >= self.threshold
        )
        offsets = np.arange(2 * WINDOW_SIZE) - np.arange(WINDOW_SIZE)[:, None]
        block, left, right = np.nonzero(
            is_match & (0 < offsets) & (offsets <= WINDOW_SIZE)
        )
        self.n_compared += len(sorted_rows) * WINDOW_SIZE
        self._unite(rows[block * WINDOW_SIZE + left], rows[block * WINDOW_SIZE + right])

    def _compare_whole(self, rows: np.ndarray) -> None:
        """Compare all pairs except those within the largest component."""
        is_outside = self._is_outside_largest(rows)
        rows, step = np.append(rows[is_outside], rows[~is_outside]), max(
            1, _MAX_CELLS_PER_BATCH // max(len(rows), 1)
        )
        unit_vectors = self.units[rows]
        for start in range(0, is_outside.sum(), step):
            is_match = (
                unit_vectors[start : min(start + step, is_outside.sum())]
                @ unit_vectors[start:].T
                >= self.threshold
            )
            self.n_compared += is_match.size
            self._unite(*(rows[start + indices] for indices in np.nonzero(is_match)))

    def _is_outside_largest(self, rows: np.ndarray) -> np.ndarray:
        components = np.unique(self.leaders[self.parts[rows]], return_inverse=True)[1]
        return components != np.bincount(components, minlength=1).argmax()

    def _unite(self, left: np.ndarray, right: np.ndarray) -> None:
        left = self.leaders[self.parts[left]]
        right = self.leaders[self.parts[right]]
        if (needs_merge := left != right).any():
            star_edges = spanning_edges(left[needs_merge], right[needs_merge])
            leader_map = np.arange(len(self.leaders))
            leader_map[star_edges["right"]] = star_edges["left"]
            self.leaders = leader_map[self.leaders]
