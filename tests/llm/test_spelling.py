"""Tests for spelling variant grouping against a brute-force all-pairs reference."""

import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import plain
from tests.support import assert_same_rows, rows
from wardlens.llm import near_words
from wardlens.llm.fm_index import LEFT, RIGHT, WordIndex
from wardlens.llm.near_words import find_near_pairs
from wardlens.llm.spelling import group_spellings, extract_word_occurrences
from wardlens.session import create_local_dataframe

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def make_occurrences(table, word_counts: dict):
    occurrence_col = F.explode(F.array_repeat("word", F.col("n"))).alias("use")
    return table(list(word_counts.items()), "word string, n int").select(
        "*", occurrence_col
    )


@settings(max_examples=200, deadline=None)
@given(
    st.sets(st.text("abé😀", min_size=1, max_size=12), min_size=1, max_size=30),
    st.randoms(),
)
def test_fm_index_interval_counts_matches_for_any_extension_order(words, rng):
    words = sorted(words)
    index = WordIndex(words)
    text = "$" + "$".join(words) + "$"
    word_id = rng.randrange(len(words))
    span_start = int(index.starts[word_id]) - 1
    span_end = span_start + len(words[word_id]) + 2
    start = end = rng.randrange(span_start + 1, span_end - 1)
    interval = index.everywhere(1)
    directions = [LEFT] * (start - span_start) + [RIGHT] * (span_end - end - 1)
    for direction in [RIGHT, *rng.sample(directions, len(directions))]:
        start, end = (start - 1, end) if direction == LEFT else (start, end + 1)
        interval = index.extend(
            interval, index.text[[start if direction == LEFT else end - 1]], direction
        )
        assert interval[2, 0] == sum(
            text.startswith(text[start:end], offset) for offset in range(len(text))
        )
    assert interval[0, 0] == word_id


@pytest.mark.parametrize("block_letters", [near_words.BLOCK_LETTERS, 20])
def test_finds_each_near_pair_exactly_once_with_skewed_keys(
    spark, monkeypatch, request, block_letters
):
    monkeypatch.setattr(near_words, "BLOCK_LETTERS", block_letters)
    request.addfinalizer(lambda: spark.conf.unset(ARROW_BATCH_SIZE_KEY))
    spark.conf.set(ARROW_BATCH_SIZE_KEY, "50")
    rng = random.Random(0)
    words = {"".join(rng.choices("aabé😀", k=rng.randint(0, 8))) for _ in range(1100)}
    words |= {
        "prefixed" + "".join(rng.choices("abc", k=rng.randint(4, 6)))
        for _ in range(300)
    }
    vocabulary = create_local_dataframe(
        spark, [(word, len(word)) for word in words], "word string, n long"
    )
    pairs = itertools.combinations(sorted(words, key=lambda word: (len(word), word)), 2)
    expected = [
        (a, len(a), b, len(b)) for a, b in pairs if plain.is_one_edit_apart(a, b)
    ]
    assert len(expected) > 2000
    assert_same_rows(find_near_pairs(vocabulary), expected)


def test_forms_and_roots_match_brute_force(table):
    rng = random.Random(1)
    word_counts = {
        "".join(rng.choices("abcé", k=rng.randint(4, 6))): int(2 ** rng.uniform(0, 7))
        for _ in range(700)
    }
    expected = plain.spelling_groups(
        {word: n for word, n in word_counts.items() if len(word) >= 5 and n >= 3}
    )
    assert any(form not in (None, root) for _, form, root, *_ in expected)
    assert_same_rows(group_spellings(make_occurrences(table, word_counts)), expected)


def test_handles_ties_long_chains_long_words_and_nulls(table):
    word_counts = {"a" * length: 3 * 2 ** (length - 5) for length in range(5, 15)}
    word_counts |= {"house": 3, "mouse": 6, "douse": 6, "éouse": 6, "horse": 5}
    word_counts |= {"x" * 3000: 3, "x" * 1000 + "y" + "x" * 2000: 6}
    actual = group_spellings(
        make_occurrences(table, word_counts | {None: 9, "": 9, "rouse": 2})
    )
    assert_same_rows(actual, plain.spelling_groups(word_counts))
    forms_and_roots = actual.where("word IN ('aaaaa', 'house')").select("form", "root")
    assert rows(forms_and_roots) == [("a" * 6, "a" * 14), ("douse", "douse")]


def test_extracts_and_groups_words_from_edge_case_documents(table, odd_rows):
    actual = extract_word_occurrences(
        table([(1, None), (2, ""), (None, "Éa-BC9 dÀ×ÿĀz"), (3, "x"), (3, "x")])
    )
    assert_same_rows(
        actual,
        [(None, "Éa"), (None, "bc"), (None, "dÀ×ÿ"), (None, "z"), (3, "x"), (3, "x")],
    )
    occurrences = extract_word_occurrences(table(odd_rows))
    word_counts = dict(
        rows(
            occurrences.groupBy("word")
            .count()
            .where("length(word) >= 5 AND count >= 3")
        )
    )
    assert_same_rows(group_spellings(occurrences), plain.spelling_groups(word_counts))


def test_handles_empty_or_single_word_input_and_rejects_invalid_form_ratio(table):
    assert group_spellings(extract_word_occurrences(table([]))).collect() == []
    assert rows(group_spellings(make_occurrences(table, {"alone": 3}))) == [
        ("alone", None, "alone", 3, 0, None)
    ]
    with pytest.raises(ValueError, match="form_ratio"):
        group_spellings(table([]), form_ratio=1)
