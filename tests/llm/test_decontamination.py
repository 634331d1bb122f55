"""Test phrase search and benchmark overlap against a brute-force sliding-window reference."""

import random

import pytest

from tests.llm import plain
from tests.llm.made_up import generate_text, words
from tests.support import assert_same_rows
from wardlens.llm import phrase_index, postings, storage
from wardlens.llm.decontamination import tokenize_benchmark, detect_contamination
from wardlens.llm.phrase_index import PhraseIndex
from wardlens.session import create_local_dataframe

BENCHMARK_SCHEMA = "item_id long, text string"


def assert_overlap(table, documents, items, window: int):
    result_df = detect_contamination(
        table(documents), table(items, BENCHMARK_SCHEMA), window
    )
    expected = [
        (doc_id, *plain.overlap(text, items, window)) for doc_id, text in documents
    ]
    actual_df = result_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert_same_rows(actual_df, [(*row, row[2] > 0) for row in expected])


def test_handles_edge_case_documents_and_benchmark_items(table, odd_rows):
    passage = words(50, 14)
    documents = [
        *odd_rows,
        (20, "Before: " + ", ".join(passage[2:]) + "! After"),
        (21, " ".join(passage[:9])),
        (22, " ".join(passage[9:] + passage * 2)),
    ]
    items = [
        (9, " ".join(passage)),
        (10, " ".join(passage)),
        (10, "two words"),
        (None, "ONE"),
        (3, None),
        (4, ""),
        (5, "?!"),
        (6, generate_text(11, 30_000)[-90:]),
        (7, generate_text(6)),
        (7, generate_text(6)),
        (8, "unheard of"),
    ]
    assert_overlap(table, documents, items, 10)


@pytest.mark.parametrize("in_small_parts", [False, True])
def test_detects_overlap_with_high_frequency_words(table, monkeypatch, in_small_parts):
    if in_small_parts:
        monkeypatch.setattr(phrase_index, "SEGMENT_BYTES", 300)
        monkeypatch.setattr(phrase_index, "BLOCK_BYTES", 120)
        monkeypatch.setattr(phrase_index, "PIECE_WORDS", 2)
        monkeypatch.setattr(postings, "CANDIDATES_AT_ONCE", 30)
        monkeypatch.setattr(storage, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(3)
    texts = [
        " ".join(rng.choices("abc", [3, 2, 1], k=rng.randint(*length_range)))
        for length_range in [(0, 25), (4, 12)] * 100
    ]
    assert_overlap(
        table, list(enumerate(texts[::2])), list(enumerate(texts[1:30:2])), 6
    )


def test_proximity_search_in_reopened_index(spark, table, tmp_path):
    texts = [
        "the red fox ran",
        "the red old fox then ran",
        "red the the the fox ran red",
        "the red",
        "fox ran the ran",
    ]
    PhraseIndex.build(
        table(enumerate(texts)).coalesce(1).sortWithinPartitions("doc_id"),
        str(tmp_path / "index"),
    )
    index = PhraseIndex.open(spark, str(tmp_path / "index"))
    phrases_df = create_local_dataframe(
        spark, [("q", ["red", "fox", "ran"])], "item_id string, words array<string>"
    )
    for slop, expected in {
        0: [(0, 1, 3)],
        1: [(0, 1, 3), (1, 1, 5)],
        3: [(0, 1, 3), (1, 1, 5), (2, 0, 5)],
    }.items():
        assert_same_rows(
            index.search(phrases_df, slop).select("doc_id", "first_word", "last_word"),
            expected,
        )


def test_merges_item_spans_across_pieces_and_blocks(table, monkeypatch):
    passage = words(60, 40)
    documents_df = table([(1, " ".join(passage[:25] + ["gap"] + passage))])
    benchmark_df = table([(7, " ".join(passage))], BENCHMARK_SCHEMA)
    monkeypatch.setattr(phrase_index, "BLOCK_BYTES", 300)
    monkeypatch.setattr(phrase_index, "PIECE_WORDS", 3)
    assert detect_contamination(documents_df, benchmark_df).first().spans == [
        (0, 24, "7"),
        (26, 65, "7"),
    ]


def test_large_benchmark_search_shuffles_only_matches(spark, table, monkeypatch):
    index = PhraseIndex.build(table([(i, generate_text(i)) for i in range(300)]))
    plans = []
    original_store = storage.store

    def record_plan_and_store(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_store(df, *args)

    for module in (storage, phrase_index):
        monkeypatch.setattr(module, "store", record_plan_and_store)
    benchmark_df = create_local_dataframe(
        spark, [(i, generate_text(i)) for i in range(290, 5000)], BENCHMARK_SCHEMA
    )
    matches_df = index.search(tokenize_benchmark(benchmark_df), window=10).select(
        "doc_id", "item_id", "first_word", "last_word"
    )
    assert_same_rows(matches_df, [(i, str(i), 0, 59) for i in range(290, 300)])
    assert plans and not any("Exchange" in plan for plan in plans)


def test_handles_empty_inputs_and_documents_without_words(table, odd_rows):
    assert_overlap(table, [], [(1, "one")], 10)
    assert_overlap(table, [(1, None), (2, "...")], [(1, "one")], 10)
    assert_overlap(table, odd_rows, [], 10)
