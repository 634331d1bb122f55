"""A task-local bidirectional FM-index over one block of words (Lam et al., 2009).

The indexed text is the sorted words, each surrounded by delimiters. A pattern is represented by its *interval*: the
start of its range in the suffix array of the text, the start of its range in that of the reversed text, and its number
of occurrences. Intervals are stored as the columns of a three-row matrix, so searches are vectorised across the block.
"""

from __future__ import annotations

import numpy as np

from wardlens.llm.batches import sizes_to_offsets

DELIMITER = 0
LEFT, RIGHT = -1, 1


class WaveletMatrix:
    """Counts symbols in ranges of a Burrows-Wheeler transform, using one level per symbol bit."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        symbol_offsets = np.zeros(int(symbols.max()) + 1, np.int64)
        for bit in reversed(range(max(1, int(symbols.max()).bit_length()))):
            is_set = (symbols >> bit) & 1 == 1
            self._levels.append((bit, sizes_to_offsets(~is_set).astype(np.int32)))
            symbols = np.concatenate([symbols[~is_set], symbols[is_set]])
        # After the last level, equal symbols are contiguous, but the runs are not in suffix array order.
        run_starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        symbol_offsets[symbols[run_starts]] = run_starts
        self._to_suffix_rank = (
            sizes_to_offsets(np.bincount(symbols))[:-1] - symbol_offsets
        )

    def narrow(
        self, starts: np.ndarray, sizes: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return, per range and symbol, the first LF-mapped suffix rank and the counts of equal and smaller symbols."""
        ends, n_smaller = starts + sizes, 0
        for bit, zeros in self._levels:
            is_set = (symbols >> bit) & 1 == 1
            low = zeros[starts]
            high = zeros[ends]
            n_smaller = n_smaller + is_set * (high - low)
            starts = np.where(is_set, zeros[-1] + starts - low, low)
            ends = np.where(is_set, zeros[-1] + ends - high, high)
        return starts + self._to_suffix_rank[symbols], ends - starts, n_smaller

    def distinct(
        self, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct symbols in each range, as parallel arrays of range indices and symbols."""
        range_ids = np.arange(len(starts))
        symbols = np.zeros(len(starts), np.int64)
        ends = starts + sizes
        for bit, zeros in self._levels:
            low, high = zeros[starts], zeros[ends]
            starts = np.append(low, zeros[-1] + starts - low)
            ends = np.append(high, zeros[-1] + ends - high)
            is_nonempty = starts < ends
            range_ids = np.tile(range_ids, 2)[is_nonempty]
            symbols = np.append(symbols, symbols | 1 << bit)[is_nonempty]
            starts = starts[is_nonempty]
            ends = ends[is_nonempty]
        return range_ids, symbols


class WordIndex:
    """FM-index of distinct words in code-point order. ``text`` holds their symbols and ``starts`` their offsets.

    Once a pattern spans a whole word and both delimiters, the first row of its interval is that word's index.
    """

    def __init__(self, words: list[str]):
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = sizes_to_offsets(self.lengths + 1)[:-1] + 1
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<i4")
        symbols = np.cumsum(np.bincount(code_points) > 0)[code_points]
        self.text = np.insert(symbols, sizes_to_offsets(self.lengths), DELIMITER)
        text_by_side = {LEFT: self.text, RIGHT: self.text[::-1]}
        self._transforms = {
            side: WaveletMatrix(_burrows_wheeler_transform(text))
            for side, text in text_by_side.items()
        }

    def everywhere(self, n_patterns: int) -> np.ndarray:
        """Return the initial intervals for ``n_patterns`` empty patterns."""
        return np.tile([[0], [0], [len(self.text) - 1]], n_patterns)

    def extend(
        self, intervals: np.ndarray, symbols: np.ndarray, side: int
    ) -> np.ndarray:
        """Extend each pattern by one symbol on the ``LEFT`` or ``RIGHT`` and return the new intervals."""
        starts, opposite_starts = intervals[:2] if side == LEFT else intervals[1::-1]
        starts, sizes, n_smaller = self._transforms[side].narrow(
            starts, intervals[2], symbols
        )
        return np.stack(
            [starts, opposite_starts + n_smaller, sizes]
            if side == LEFT
            else [opposite_starts + n_smaller, starts, sizes]
        )

    def letters_beside(
        self, intervals: np.ndarray, side: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of pattern indices and the non-delimiter symbols that can extend them on ``side``."""
        pattern_ids, symbols = self._transforms[side].distinct(
            intervals[0 if side == LEFT else 1], intervals[2]
        )
        return pattern_ids[symbols != DELIMITER], symbols[symbols != DELIMITER]

    def match(
        self, intervals: np.ndarray, positions: np.ndarray, side: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend patterns with text from ``positions`` through the next delimiter; return match indices and intervals."""
        matches = np.zeros_like(intervals)
        active_ids = np.arange(len(positions))
        while len(active_ids):
            intervals = self.extend(intervals, self.text[positions], side)
            at_delimiter = self.text[positions] == DELIMITER
            matches[:, active_ids[at_delimiter]] = intervals[:, at_delimiter]
            is_active = ~at_delimiter & (intervals[2] > 0)
            active_ids = active_ids[is_active]
            intervals = intervals[:, is_active]
            positions = positions[is_active] + side
        return np.flatnonzero(matches[2]), matches[:, matches[2] > 0]


def _burrows_wheeler_transform(text: np.ndarray) -> np.ndarray:
    """Sort suffixes up to their next delimiter by prefix doubling and return the symbol preceding each one."""
    ranks = text[1:].astype(np.int64)
    positions = np.arange(len(text) - 1)
    delimiters = np.flatnonzero(ranks == DELIMITER)
    word_ends = np.repeat(delimiters, np.diff(delimiters, prepend=-1))
    for level in range(int((word_ends - positions).max()).bit_length()):
        if ranks.max() >= 1 << 31:
            ranks = np.unique(ranks, return_inverse=True)[1]
        ranks = (
            ranks * (ranks.max() + 1)
            + ranks[np.minimum(positions + (1 << level), word_ends)]
        )
    return text[np.argsort(ranks, kind="stable")]
