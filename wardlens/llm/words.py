"""Executor-side word splitting and shingle hashing."""

from __future__ import annotations

import itertools
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from wardlens.llm.batches import binary_array, get_bytes_and_offsets, sizes_to_offsets

SHINGLE_SEED = 42
CHUNK_BYTES = 1 << 20
_WHITE_SPACE = re.compile(rb"\s")
_IS_WORD_BYTE = bytes(
    byte >= 0x80 or chr(byte) in string.ascii_letters + string.digits
    for byte in range(256)
)


class WordBatch(NamedTuple):
    """Dictionary-encoded words of a batch: the distinct terms, each word's term index, and each text's offsets."""

    terms: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    data, text_offsets = get_bytes_and_offsets(texts)
    lowercased = data.tobytes().lower()
    is_word_byte = np.frombuffer(lowercased.translate(_IS_WORD_BYTE), bool)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
    ends = np.flatnonzero(is_word_byte & is_boundary[1:]) + 1
    words = binary_array(
        np.frombuffer(lowercased, np.uint8)[is_word_byte],
        sizes_to_offsets(ends - starts),
    ).dictionary_encode()
    return WordBatch(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )


def shingle_hashes(text: bytes, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the XXH64 hashes of all space-joined shingles of ``shingle_size`` words, one array per chunk of text.

    Unlike ``split_words``, this splits on ASCII whitespace. A-Z is lowercased. A text with at least one but fewer than
    ``shingle_size`` words yields a single shingle.
    """
    start, words, has_shingles = 0, [], False
    while start < len(text):
        separator = _WHITE_SPACE.search(text, start + CHUNK_BYTES)
        end = separator.end() if separator else len(text)
        words += text[start:end].lower().split()
        if len(words) >= shingle_size:
            yield _hash_shingles(
                map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
            )
            words, has_shingles = words[len(words) - shingle_size + 1 :], True
        start = end
    if words and not has_shingles:
        yield _hash_shingles(iter([b" ".join(words)]))


def _hash_shingles(shingles: Iterator[bytes]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SHINGLE_SEED)), np.uint64
    )
