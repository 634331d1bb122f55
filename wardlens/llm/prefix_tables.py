"""Task-local byte-pair encoding (BPE), using dynamic programming over word prefixes.

A token sequence is the BPE encoding if and only if every adjacent pair is unchanged when re-encoded in isolation
(Berglund and van der Merwe, 2023). Of all tokens that end a prefix, only one is therefore compatible with the
encoding of the preceding bytes. A text's *prefix table* stores that last token for each byte. Backtracking through
the table recovers the ids, an append only adds entries, and an edit only changes nearby entries.

*Words* are matches of the split pattern and are encoded independently. Bytes are represented as Latin-1 strings.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache
from itertools import accumulate, pairwise
from os.path import commonprefix

import ahocorasick
import numpy as np
import pyarrow as pa
from tokenizers import Regex, pre_tokenizers

from wardlens.llm.batches import binary_array, get_bytes_and_offsets
from wardlens.llm.json_tokenizer import find_word_boundaries
from wardlens.llm.span_encoding import SpanEncoder

# Matches contractions; runs of letters, digits or symbols, each with an optional leading space; and whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
MAX_CACHED_PAIRS = 200_000


class BpeVocabulary:
    """A vocabulary whose ids are merge ranks, parsed from a file with one base64 token and its rank per line."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {
            base64.b64decode(token).decode("latin-1"): int(rank)
            for token, rank in lines
        }
        self.spellings = {rank: token for token, rank in self.ranks.items()}
        if len(self.spellings) < len(self.ranks) or any(
            chr(byte) not in self.ranks for byte in range(256)
        ):
            raise ValueError(
                "A byte-level vocabulary needs a token for every byte, and no rank twice"
            )
        self.longest = max(map(len, self.ranks))
        self._finder = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self._finder.add_word(token, (rank, len(token)))
        self._finder.make_automaton()
        self._merges = cache(self._merges)
        self.can_follow = lru_cache(MAX_CACHED_PAIRS)(self.can_follow)

    def extend(self, table: list[int], word: str) -> list[int]:
        """Extend the table for a prefix of ``word`` in place with entries for the remaining bytes."""
        scan_start = max(0, len(table) - self.longest)
        can_follow = self.can_follow
        next_end = len(table) - scan_start
        for end, (token_id, size) in self._finder.iter(word[scan_start:]):
            if end == next_end and can_follow(
                table[-size] if size <= len(table) else None, token_id
            ):
                table.append(token_id)
                next_end += 1
        return table

    def trace_back(self, table: Sequence[int]) -> list[int]:
        """Backtrack through a prefix table to recover the token ids."""
        ids, end = [], len(table)
        while end > 0:
            ids.append(table[end - 1])
            end -= len(self.spellings[ids[-1]])
        return ids[::-1]

    def can_follow(self, previous_id: int | None, token_id: int) -> bool:
        """Check whether two adjacent tokens re-encode to the same pair. ``previous_id`` is None at a word's start.

        Replays both tokens' merges in rank order. They are compatible unless a merge across their boundary ranks first.
        """
        right = self._merges(token_id)
        if previous_id is None or not right:
            return bool(right)
        left = iter(self._merges(previous_id))
        right = iter(right)
        (left_rank, _, last), (right_rank, first, _) = next(left), next(right)
        while True:
            boundary_rank = self.ranks.get(last + first, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_rank, first, _ = next(right)
            elif left_rank < math.inf:
                left_rank, _, last = next(left)
            else:
                return True

    def _merges(self, token_id: int) -> list[tuple[float, str, str]]:
        """Return a token's merge ranks, each with the first and last part before that merge. Empty if unreachable."""
        parts, merges = list(self.spellings[token_id]), []
        while len(parts) > 1:
            rank, index = min(
                (self.ranks.get(a + b, math.inf), index)
                for index, (a, b) in enumerate(pairwise(parts))
            )
            if rank == math.inf:
                return []
            merges.append((rank, parts[0], parts[-1]))
            parts[index : index + 2] = [self.spellings[rank]]
        return [*merges, (math.inf, parts[0], parts[0])]


class PrefixEncoder(SpanEncoder):
    """Encodes texts using prefix tables, updates tables incrementally after edits, and decodes ids."""

    def __init__(self, rank_file: bytes):
        self.tokens = BpeVocabulary(rank_file)
        super().__init__(max(self.tokens.spellings) + 1)
        self._split = pre_tokenizers.Split(
            Regex(SPLIT_PATTERN), "isolated"
        ).pre_tokenize_str
        token_strings = (
            self.tokens.spellings.get(rank, _bytes("�"))
            for rank in range(self.n_ids + 1)
        )
        self._surfaces = pa.array(
            [token.encode("latin-1") for token in token_strings], pa.large_binary()
        )

    def safe_boundaries(self, data: np.ndarray) -> np.ndarray:
        return find_word_boundaries(data)

    def encode_spans(self, spans: list[str]) -> Iterator[list[int]]:
        return map(self.tokens.trace_back, self.tables(spans))

    def words(self, text: str) -> list[str]:
        """Pre-tokenize text with the split pattern, using a fast path for the common single-word case."""
        return (
            [text]
            if text.removeprefix(" ").isalpha()
            else [word for word, _ in self._split(text)]
        )

    def tables(self, texts: list[str]) -> Iterator[list[int]]:
        """Yield each text's prefix table. Consecutive words reuse common-prefix entries, so sorted input is faster."""
        table, previous = [], ""
        for text in texts:
            text_table = []
            for word in map(_bytes, self.words(text)):
                del table[len(commonprefix((previous, word))) :]
                text_table += self.tokens.extend(table, word)
                # A word in the vocabulary encodes as a single token, even if it is unreachable through merges.
                text_table[-1], previous = (
                    self.tokens.ranks.get(word, text_table[-1]),
                    word,
                )
            yield text_table

    def edited(
        self, table: list[int], start: int, end: int, replacement: str
    ) -> list[int]:
        """Return the prefix table after replacing the characters from ``start`` to ``end`` (exclusive).

        Only the span between the nearest safe boundaries is re-split. Within it, each word keeps its entries for
        the bytes before the edit, and reuses the old entries after the edit once old and new converge.
        """
        old = "".join(self.tokens.spellings[token_id][-1] for token_id in table)
        text = old.encode("latin-1").decode()
        start, end = len(text[:start].encode()), len(text[: max(start, end)].encode())
        new = old[:start] + _bytes(replacement) + old[end:]
        shift = len(new) - len(old)
        boundaries = self._cuts(old)
        low = np.intersect1d(boundaries[boundaries <= start], self._cuts(new))[-1]
        high = np.intersect1d(boundaries[boundaries >= end], self._cuts(new) - shift)[0]
        old_ends = dict(self._word_bounds(old, low, high))
        old_starts = {last + shift: first for first, last in old_ends.items()}

        updated_table = table[:low]
        for first, last in self._word_bounds(new, low, high + shift):
            head = table[
                first : max(first, min(start, last, old_ends.get(first, 0) - 1))
            ]
            tail = (
                table[max(end, first - shift, old_starts[last]) : last - shift]
                if last in old_starts
                else []
            )
            updated_table += self._bridge(head, new[first:last], tail)
        return updated_table + table[high:]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence to bytes. Out-of-vocabulary ids decode as U+FFFD."""
        ids = np.where((ids >= 0) & (ids < self.n_ids), ids, self.n_ids)
        data, token_offsets = get_bytes_and_offsets(self._surfaces.take(ids))
        return binary_array(data, token_offsets[offsets])

    def _bridge(self, table: list[int], word: str, tail: list[int]) -> list[int]:
        """Extend ``table`` over ``word``, reusing the old ``tail`` once the entries converge.

        An entry looks back at most the maximum token length, so once that many entries match, all later ones do too.
        """
        lookback = self.tokens.longest
        tail_start = len(word) - len(tail)
        for offset in range(lookback, len(tail), lookback):
            if (
                self.tokens.extend(table, word[: tail_start + offset])[-lookback:]
                == tail[offset - lookback : offset]
            ):
                return table + tail[offset:]
        self.tokens.extend(table, word)
        return [*table[:-1], self.tokens.ranks.get(word, table[-1])]

    def _cuts(self, data: str) -> np.ndarray:
        inner_boundaries = np.flatnonzero(
            self.safe_boundaries(np.frombuffer(data.encode("latin-1"), np.uint8))
        )
        return np.concatenate([[0], inner_boundaries, [len(data)]])

    def _word_bounds(self, data: str, low: int, high: int) -> Iterator[tuple[int, int]]:
        words = self.words(data[low:high].encode("latin-1").decode())
        return pairwise(
            accumulate((len(word.encode()) for word in words), initial=int(low))
        )


class PrefixTableEncoder(PrefixEncoder):
    """Returns each text's prefix table instead of its token ids."""

    def encode_spans(self, spans: list[str]) -> Iterator[list[int]]:
        return self.tables(spans)


def _bytes(text: str) -> str:
    return text if text.isascii() else text.encode().decode("latin-1")
