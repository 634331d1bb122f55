"""Encoder for the ``tokenizers`` library's JSON format, with detection of safe split points in text."""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
from tokenizers import AddedToken, Tokenizer

from wardlens.llm.span_encoding import SpanEncoder

# Matches contractions, words, single digits and runs of punctuation, but not whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Tokenizer steps known to give the same result on a whole text as on its individual spans.
_SAFE_NORMALIZERS = ({"type": "NFC"}, {"type": "NFD"}, {"type": "Lowercase"})
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_SPLIT_KEEPING_SPACES = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
_SPLITS_DROPPING_SPACES = (
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "Whitespace"},
    {"type": "BertPreTokenizer"},
)
_BYTE_LEVEL_STEP = {"type": "ByteLevel", "add_prefix_space": False}

# Letters below this code point (Latin, Greek and Cyrillic) never combine with each other under normalisation.
_END_OF_CYRILLIC = 0x500
# Lead bytes of the UTF-8 sequences that may encode whitespace.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Byte classes. _LEADS_* are lead bytes of visible two- or three-byte characters; the last three classes are ASCII.
_OTHER, _SPACE, _LINE_FEED, _LEADS_TWO, _LEADS_THREE, _VISIBLE, _STOP, _LETTER = range(
    8
)


class JsonEncoder(SpanEncoder):
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Falls back to encoding whole texts if the tokenizer's steps are not known to be safe for splitting.
    """

    def __init__(self, vocabulary: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = _can_cut(self._tokenizer)
        self._spellings = _build_char_map(self._tokenizer) if self._can_cut else {}
        letters = "".join(map(chr, self._spellings)).replace(" ", "")
        self._is_plain_word = re.compile(
            f" ?[{letters}]+" if letters else "(?!)"
        ).fullmatch
        super().__init__(max(self._tokenizer.get_vocab().values()) + 1)

    def safe_boundaries(self, data: np.ndarray) -> np.ndarray:
        return (
            find_word_boundaries(data) if self._can_cut else np.zeros(len(data), bool)
        )

    def encode_spans(self, spans: list[str]) -> Iterator[list[int]]:
        """Yield each span's ids. Plain words skip normalisation and pre-tokenization, which cost more than merging."""
        plain_mask = list(map(self._is_plain_word, spans))
        tokenize = self._tokenizer.model.tokenize
        fallback_spans = [
            span for span, is_plain in zip(spans, plain_mask) if not is_plain
        ]
        encodings = iter(
            self._tokenizer.encode_batch_fast(fallback_spans, add_special_tokens=False)
        )
        for span, is_plain in zip(spans, plain_mask):
            yield (
                [token.id for token in tokenize(span.translate(self._spellings))]
                if is_plain
                else next(encodings).ids
            )


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the word boundaries in UTF-8 bytes.

    Boundaries fall between a visible character and a space or line feed, after a lone line feed, and between an
    ASCII letter and one of ``.,;:!?``.
    """
    class_table = np.full(256, _OTHER, np.uint8)
    class_table[0x21:0x7F], class_table[0xC2:0xE0], class_table[0xE0:0xF0] = (
        _VISIBLE,
        _LEADS_TWO,
        _LEADS_THREE,
    )
    (
        class_table[list(_WHITESPACE_LEAD_BYTES)],
        class_table[ord(" ")],
        class_table[ord("\n")],
    ) = (_OTHER, _SPACE, _LINE_FEED)
    class_table[list(b".,;:!?")], class_table[list(string.ascii_letters.encode())] = (
        _STOP,
        _LETTER,
    )

    byte_classes = np.frombuffer(
        bytes(3) + data.tobytes().translate(class_table.tobytes()), np.uint8
    )
    prev, curr = byte_classes[2:-1], byte_classes[3:]
    after_visible = (
        (prev >= _VISIBLE)
        | (byte_classes[1:-2] == _LEADS_TWO)
        | (byte_classes[:-3] == _LEADS_THREE)
    )
    boundaries = (after_visible & ((curr == _SPACE) | (curr == _LINE_FEED))) | (
        (curr == _STOP) & (prev == _LETTER)
    )
    boundaries[1:] |= (after_visible & (curr == _LINE_FEED))[:-1] & (
        curr[1:] >= _LEADS_TWO
    )
    return boundaries


def _can_cut(tokenizer: Tokenizer) -> bool:
    """Return True if no tokenizer step or added token can cross a word boundary."""
    first_step, *later_steps = _get_component_steps(
        tokenizer.pre_tokenizer, "pretokenizers"
    ) or [{}]
    drops_spaces = _matches_known_step(first_step, _SPLITS_DROPPING_SPACES)
    normalizers = [*_SAFE_NORMALIZERS, *[_COLLAPSE_WHITESPACE] * drops_spaces]
    return (
        (drops_spaces or _matches_known_step(first_step, [_SPLIT_KEEPING_SPACES]))
        and all(_matches_known_step(step, [_BYTE_LEVEL_STEP]) for step in later_steps)
        and all(
            _matches_known_step(step, normalizers)
            for step in _get_component_steps(tokenizer.normalizer, "normalizers")
        )
        and not any(
            map(_may_cross_boundary, tokenizer.get_added_tokens_decoder().values())
        )
    )


def _build_char_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a translation table from letters and a leading space to their normalised, pre-tokenized forms.

    Only letters that stay alphabetic after normalisation are included. Safe steps transform words made of these
    letters one character at a time.
    """
    if any(
        token.content.isalpha()
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return {}
    normalise = (
        tokenizer.normalizer.normalize_str if tokenizer.normalizer is not None else str
    )

    def preprocess(text: str) -> str:
        return "".join(
            piece
            for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalise(text))
        )

    letters = [
        c
        for c in map(chr, range(_END_OF_CYRILLIC))
        if c.isalpha() and normalise(c).isalpha()
    ]
    return {ord(letter): preprocess(letter) for letter in letters} | {
        ord(" "): preprocess(" a").removesuffix("a")
    }


def _may_cross_boundary(token: AddedToken) -> bool:
    has_boundary = find_word_boundaries(
        np.frombuffer(token.content.encode(), np.uint8)
    ).any()
    return (
        has_boundary
        or token.lstrip
        or token.rstrip
        or token.single_word
        or any(map(str.isspace, token.content))
    )


def _get_component_steps(component, steps_key: str) -> list[dict]:
    if component is None:
        return []
    config = json.loads(component.__getstate__())
    return config.get(steps_key, [config])


def _matches_known_step(step: dict, known_steps: Iterable[dict]) -> bool:
    return any(
        all(step.get(key) == value for key, value in known_step.items())
        for known_step in known_steps
    )
