"""Task-local SentencePiece tokenization, using Viterbi search that reuses state across words with a common prefix.

The best segmentation maximises the sum of piece scores, which are log-probabilities. A unigram model stores them
directly. A BPE model only ranks its pieces by descending frequency, so Zipf's law converts ranks to probabilities.

The best segmentation can differ from the result of applying a BPE model's merges. When exact BPE ids are needed, the
same traversal finds them: a piece sequence is the BPE encoding if and only if every adjacent pair is unchanged when
re-encoded in isolation (Berglund and van der Merwe, 2023).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from wardlens.llm.batches import get_bytes_and_offsets
from wardlens.llm.span_encoding import SpanEncoder

WORD_BOUNDARY_MARKER = "▁"
MAX_CACHED_PAIRS = 300_000
# Subtracted from the lowest piece score to get the score of an unknown character.
_UNKNOWN_PENALTY = 10.0
# Rank-based scores are quantised to this step so that sums are exact and ties do not depend on rounding.
_SCORE_STEP = 2.0**-16

Node = tuple[float, int, int]


class PieceModel(SpanEncoder):
    """Splits texts into boundary-marked words, encodes them with the ``sentencepiece`` library, and decodes ids."""

    def __init__(self, vocabulary: bytes):
        self.model = model = sentencepiece_model_pb2.ModelProto.FromString(vocabulary)
        super().__init__(len(model.pieces))
        self.ids = {
            p.piece: i
            for i, p in enumerate(model.pieces)
            if p.type in (p.NORMAL, p.USER_DEFINED)
        }
        self._normalise = SentencePieceProcessor(model_proto=vocabulary).normalize

        raw_model = sentencepiece_model_pb2.ModelProto.FromString(vocabulary)
        raw_model.normalizer_spec.Clear()
        raw_model.normalizer_spec.add_dummy_prefix = (
            raw_model.normalizer_spec.remove_extra_whitespaces
        ) = False
        self.verbatim = SentencePieceProcessor(
            model_proto=raw_model.SerializeToString()
        )

        # A split point is safe if no piece can span it.
        self._marks_lead = WORD_BOUNDARY_MARKER in self.ids and not any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in self.ids
        )
        self._separable = np.zeros((256, 256), bool)
        delimiters = [
            ord(char)
            for char in "\n.,;:!?"
            if model.trainer_spec.byte_fallback or char in self.ids
        ]
        self._separable[ord("\n"), :] = ord("\n") in delimiters
        self._separable[:, delimiters] = True
        for pair in {
            pair
            for piece in map(str.encode, self.ids)
            for pair in zip(piece, piece[1:])
        }:
            self._separable[pair] = False

        self._surfaces = pa.array(
            [
                _piece_to_bytes(piece, model.trainer_spec.unk_surface)
                for piece in model.pieces
            ]
        )
        strip_prefix = (
            model.normalizer_spec.add_dummy_prefix
            or model.normalizer_spec.remove_extra_whitespaces
        )
        self._has_added_mark = np.array(
            [
                strip_prefix and p.piece.startswith(WORD_BOUNDARY_MARKER)
                for p in model.pieces
            ]
        )

    def prepare(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                self._normalise(text.decode(errors="replace"))
                for text in texts.to_pylist()
            ],
            pa.large_utf8(),
        )

    def safe_boundaries(self, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data), bool)
        is_boundary[1:] = self._separable[data[:-1], data[1:]]
        if self._marks_lead:
            first, second, third = WORD_BOUNDARY_MARKER.encode()
            is_marker = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_marker[3:] &= ~is_marker[:-3]
            is_boundary[:-2] |= is_marker
        return is_boundary

    def encode_spans(self, spans: list[str]) -> Iterable[list[int]]:
        return self.verbatim.encode(spans, num_threads=1)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each id sequence to text. Out-of-vocabulary ids decode as the unknown piece."""
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self.verbatim.unk_id()
        )
        data, piece_offsets = get_bytes_and_offsets(self._surfaces.take(ids))
        starts = piece_offsets[offsets[:-1]]
        ends = piece_offsets[offsets[1:]]
        non_empty = starts < ends
        first_visible = np.searchsorted(piece_offsets, starts[non_empty], "right") - 1
        starts[non_empty] += self._has_added_mark[ids[first_visible]]
        return [
            str(data[start:end], "utf-8", "replace") for start, end in zip(starts, ends)
        ]


class SharedPrefixViterbi(PieceModel):
    """Encodes boundary-marked words by Viterbi search over their trie.

    Each lattice *edge* is a piece id or, for an out-of-vocabulary character, the bitwise complement of its code point.
    """

    def __init__(self, vocabulary: bytes):
        super().__init__(vocabulary)
        pieces = self.model.pieces
        trainer = self.model.trainer_spec
        has_unsupported_pieces = any(
            p.type in (p.USER_DEFINED, p.UNUSED) for p in pieces
        )
        if (
            trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
            or has_unsupported_pieces
        ):
            raise ValueError(
                "Viterbi search takes unigram and BPE models without user-defined or unused pieces"
            )
        self._root = (0.0, len(pieces), 0)
        model_scores = {
            piece_id: pieces[piece_id].score for piece_id in self.ids.values()
        }
        self.scores = (
            _zipf_scores(model_scores)
            if trainer.model_type == trainer.BPE
            else model_scores
        )
        self._unknown_score = min(self.scores.values()) - _UNKNOWN_PENALTY
        self._byte_ids = {
            int(p.piece[1:-1], 16): i for i, p in enumerate(pieces) if p.type == p.BYTE
        }
        self._longest = max(map(len, self.ids))

    def encode_spans(self, spans: list[str]) -> Iterator[list[int]]:
        """Yield each word's ids. Sorted input traverses the trie depth-first, so only the current path is stored.

        ``path[n]`` is the node at depth n: the best score for that prefix, its last edge and that edge's start index.
        """
        path, previous = [self._root], ""
        for word in spans:
            prefix_len = 0
            max_prefix_len = min(len(word), len(previous))
            while (
                prefix_len < max_prefix_len and word[prefix_len] == previous[prefix_len]
            ):
                prefix_len += 1
            del path[prefix_len + 1 :]
            for depth in range(prefix_len + 1, len(word) + 1):
                path.append(self._node(path, word, depth))
            yield self._trace_back(path, word)
            previous = word

    def _node(self, path: list[Node], word: str, depth: int) -> Node:
        """Return the best-scoring node at ``depth``, breaking ties by the longest edge."""
        best, get_piece_id = None, self.ids.get
        for start in range(max(0, depth - self._longest), depth):
            if (piece_id := get_piece_id(word[start:depth])) is not None:
                score = path[start][0] + self.scores[piece_id]
                if best is None or score > best[0]:
                    best = score, piece_id, start
        score = path[depth - 1][0] + self._unknown_score
        if best is None or (word[depth - 1] not in self.ids and score > best[0]):
            return score, ~ord(word[depth - 1]), depth - 1
        return best

    def _trace_back(self, path: list[Node], word: str) -> list[int]:
        """Backtrack to get the ids. Unknown characters use byte fallback if available, else one unknown id per run."""
        ids, depth = [], len(word)
        while depth:
            _, edge, depth = path[depth]
            if edge >= 0:
                ids.append(edge)
            elif self._byte_ids:
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(word[depth].encode())
                )
            elif ids[-1:] != [self.verbatim.unk_id()]:
                ids.append(self.verbatim.unk_id())
        return ids[::-1]


class MergeOrderSearch(SharedPrefixViterbi):
    """Reproduces a BPE model's encoding by allowing only adjacent pieces that are compatible with its merges."""

    def __init__(self, vocabulary: bytes):
        super().__init__(vocabulary)
        if self.model.trainer_spec.model_type != self.model.trainer_spec.BPE:
            raise ValueError("Only a BPE model has merges")
        self._spellings = [p.piece for p in self.model.pieces] + [""]
        self._pairs: dict[int, bool] = {}

    def _node(self, path: list[Node], word: str, depth: int) -> Node:
        for start in range(max(0, depth - self._longest), depth):
            if (
                piece_id := self.ids.get(word[start:depth])
            ) is not None and self._stay_apart(path[start][1], piece_id):
                return 0.0, piece_id, start
        return 0.0, ~ord(word[depth - 1]), depth - 1

    def _stay_apart(self, edge: int, piece_id: int) -> bool:
        """Check whether an edge followed by a piece re-encodes to the same pair. Only one piece per node passes."""
        cache_key = edge << 32 | piece_id
        if (is_compatible := self._pairs.get(cache_key)) is None:
            if len(self._pairs) >= MAX_CACHED_PAIRS:
                self._pairs.clear()
            left = chr(~edge) if edge < 0 else self._spellings[edge]
            encode = self.verbatim.encode
            is_compatible = self._pairs[cache_key] = encode(
                left + self._spellings[piece_id]
            ) == [*encode(left), piece_id]
        return is_compatible


def _zipf_scores(model_scores: dict[int, float]) -> dict[int, float]:
    """Rank pieces by model score and return Zipf log-probabilities (probability proportional to 1 / rank)."""
    ranked = sorted(model_scores, key=lambda piece: -model_scores[piece])
    total = math.fsum(1 / rank for rank in range(1, len(ranked) + 1))
    return {
        piece: round(-math.log(rank * total) / _SCORE_STEP) * _SCORE_STEP
        for rank, piece in enumerate(ranked, 1)
    }


def _piece_to_bytes(piece, unk_surface: str) -> bytes:
    """Return the bytes that a piece decodes to."""
    if piece.type == piece.BYTE:
        return bytes([int(piece.piece[1:-1], 16)])
    if piece.type == piece.CONTROL:
        return b""
    return (
        unk_surface
        if piece.type == piece.UNKNOWN
        else piece.piece.replace(WORD_BOUNDARY_MARKER, " ")
    ).encode()
