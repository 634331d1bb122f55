"""Tests for line-level deduplication across documents."""

import random

from tests.llm import plain
from tests.llm.made_up import generate_text
from tests.support import assert_same_rows
from wardlens.llm import storage
from wardlens.llm.line_dedup import drop_repeated_lines


def run_line_dedup(documents, **options):
    return drop_repeated_lines(documents, **options).select(
        "document.doc_id", "kept_text", "n_lines", "n_dropped"
    )


def test_keeps_duplicate_line_only_in_document_with_smallest_id(table):
    documents = table(
        [
            (
                5,
                "Shared line one\nown line of five\n shared LINE one\t\r\nshort\nÉcole normale",
            ),
            (2, "shared line one\nshort\nshared line one\n"),
            (
                9,
                "short\nécole normale\n\xa0shared line one\ntwice in nine\ntwice in nine",
            ),
            (7, "SHARED LINE ONE"),
            (3, "😀" * 9 + "\n" + "😀" * 10),
            (4, "😀" * 9 + "\n" + "😀" * 10),
        ]
    )
    assert_same_rows(
        run_line_dedup(documents),
        [
            (5, "own line of five\nshort\nÉcole normale", 5, 2),
            (2, "shared line one\nshort\nshared line one\n", 4, 0),
            (
                9,
                "short\nécole normale\n\xa0shared line one\ntwice in nine\ntwice in nine",
                5,
                0,
            ),
            (7, "", 1, 1),
            (3, "😀" * 9 + "\n" + "😀" * 10, 2, 0),
            (4, "😀" * 9, 2, 1),
        ],
    )


def test_null_and_duplicate_ids_count_as_one_document_each(table):
    line1 = "the first line"
    line2 = "the second line"
    line3 = "the third line"
    documents = [
        (1, line1),
        (1, line1),
        (1, f"{line1}\n{line2}"),
        (None, f"{line2}\n{line3}"),
        (None, line3),
        (2, None),
        (3, ""),
    ]
    assert_same_rows(
        run_line_dedup(table([*documents, (4, line1), (4, line1)])),
        [
            (1, line1, 1, 0),
            (1, line1, 1, 0),
            (1, f"{line1}\n{line2}", 2, 0),
            (None, line3, 2, 1),
            (None, line3, 1, 0),
            (2, "", 1, 0),
            (3, "", 1, 0),
            (4, "", 1, 1),
            (4, "", 1, 1),
        ],
    )


def test_random_documents_match_reference(table, odd_rows):
    rng = random.Random(0)
    lines = [
        *generate_text(1, 600).split("\n"),
        "",
        "short",
        "é" * 9,
        "É" * 10,
        "é" * 10,
    ]

    def generate_line() -> str:
        return (
            rng.choice(["", " ", "\xa0"])
            + rng.choice([str, str.upper])(rng.choice(lines))
            + rng.choice(["", "\r"])
        )

    documents = odd_rows + [
        (rng.choice([None, *range(90)]), "\n".join(generate_line() for _ in range(4)))
        for _ in range(100)
    ]
    assert_same_rows(
        run_line_dedup(table(documents)), plain.remove_repeated_lines(documents)
    )


def test_applies_custom_thresholds_to_long_document(table):
    lines = [f"line {i}" if i % 2 else "menu" for i in range(40_000)]
    documents = table([(1, "menu\nline 1"), (2, "menu"), (3, "\n".join(lines))])
    expected = [
        (1, "menu\nline 1", 2, 0),
        (2, "", 1, 1),
        (3, "\n".join(lines[1::2]), 40_000, 20_000),
    ]
    assert_same_rows(run_line_dedup(documents, min_documents=3, min_length=4), expected)


def test_preserves_input_rows_and_uses_no_python_udfs(table, odd_rows, monkeypatch):
    plans, original_store = [], storage.store

    def spy_store(df, path):
        plans.append(df._jdf.queryExecution().toString())
        return original_store(df, path)

    monkeypatch.setattr(storage, "store", spy_store)
    result = drop_repeated_lines(table(odd_rows))
    assert_same_rows(spy_store(result, None).select("document.*"), table(odd_rows))
    assert len(plans) > 1 and not any(
        node in plan for plan in plans for node in ("Python", "Pandas", "InArrow")
    )


def test_handles_empty_input(table):
    assert run_line_dedup(table([])).collect() == []
