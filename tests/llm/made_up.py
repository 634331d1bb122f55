"""Synthetic text for tests, including deliberately garbled input."""

from __future__ import annotations

import random

from hypothesis import strategies as st

_SYLLABLES = ("ba", "ke", "mi", "lo", "tu", "ran", "sel", "vor", "ith", "on", "é", "ßa")
_FRAGMENTS = (
    *"abzAZ09.,;:!?'\"-_<>|",
    " ",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\r",
    "\r\n",
    "\t",
    "\x0b",
    "\x0c",
    "\x00",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    " ",
    "　",
    "́",
    "é",
    "É",
    "ß",
    "İ",
    "Σ",
    "ﬁ",
    "梦",
    "あ",
    "😀",
    "\U000e0001",
    "'s",
    "'ll",
    " the",
    "ing",
    "tion",
    "Hello",
    "<|endoftext|>",
    "<s>",
    ");\r",
    "…",
    "​",
)

fuzzed_texts = st.lists(st.sampled_from(_FRAGMENTS), max_size=25).map("".join)


def words(seed: int, n_words: int) -> list[str]:
    """Generate synthetic words from random syllables. Shorter words repeat more often."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int = 60) -> str:
    """Generate synthetic text with twelve words per line."""
    tokens = words(seed, n_words)
    return "\n".join(
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return (id, text) rows covering every edge case for which the operators define a result."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\n "),
        (4, "one"),
        (5, "Two  WORDS"),
        (6, generate_text(6)),
        (6, generate_text(6)),
        (7, generate_text(6)),
        (8, generate_text(8)),
        (8, generate_text(9)),
        (None, generate_text(10)),
        (None, generate_text(6).upper()),
        (None, None),
        (-(1 << 62), "".join(_FRAGMENTS)),
        (1 << 62, "x" * 5000),
        (11, generate_text(11, 30_000)),
    ]
