"""Test that sketch-based profiles match exact results within their documented error bounds."""

from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tests.support import query, rows, to_pandas
from wardlens.operators import partitioning
from wardlens.plans.bedside import readings
from wardlens.plans.notes import profiles


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def folder(request):
    """Return an input directory: a sample large enough to trigger sketch compression, or the edge-case data."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=[False, True], ids=["as_read", "in_lanes"])
def lanes(request, monkeypatch):
    """Keep the readings' original partitioning, or repartition them to exceed the sketch merge fan-in."""
    if request.param:
        read_table = readings.read_table
        monkeypatch.setattr(partitioning, "SKETCHES_PER_MERGE", 3)
        monkeypatch.setattr(
            readings, "read_table", lambda *args: read_table(*args).repartition(7)
        )


def tokens_by_category(input_dir):
    stop_words = brute_force.stop_words(input_dir)
    notes = {}
    for category, text in query(
        input_dir, "SELECT category, text FROM noteevents"
    ).itertuples(index=False):
        notes.setdefault(category, []).append(
            brute_force.tokenize_for_topics(text, stop_words)
        )
    return notes


def test_item_profile(spark, folder, lanes):
    actual = to_pandas(readings.approx_item_profile(spark, folder), "itemid")
    items = query(
        folder, "FROM chartevents WHERE itemid IS NOT NULL AND isfinite(valuenum)"
    ).groupby("itemid")
    assert actual.n_values.to_dict() == items.size().to_dict()
    for itemid, group in items:
        values = np.sort(group.valuenum)
        profile = actual.loc[itemid]
        assert (profile.min_value, profile.max_value) == (values[0], values[-1])
        assert profile.n_patients == pytest.approx(group.subject_id.nunique(), rel=0.03)
        for name, quantile in readings.PERCENTILES.items():
            min_rank = np.searchsorted(values, profile[name]) + 1
            max_rank = np.searchsorted(values, profile[name], "right")
            tolerance = 0.0005 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_item_auc(spark, folder, lanes):
    labelled = query(
        folder,
        """SELECT itemid, valuenum, mort_icu FROM chartevents JOIN adult_icu USING (icustay_id)
           WHERE itemid IS NOT NULL AND isfinite(valuenum) AND train = 1 AND mort_icu IN (0, 1)""",
    )
    expected = []
    for itemid, group in labelled.groupby("itemid"):
        died = group.mort_icu == 1
        auc = None
        if died.any() and not died.all():
            auc = pytest.approx(
                (group.valuenum.rank()[died].mean() - (died.sum() + 1) / 2)
                / (~died).sum(),
                abs=0.004,
            )
        expected.append((itemid, died.sum(), (~died).sum(), auc))
    assert rows(readings.approx_item_auc(spark, folder)) == expected


def test_vocabulary_size(spark, folder):
    def compute_counts(notes):
        return (
            len(notes),
            sum(map(len, notes)),
            pytest.approx(len(set().union(*notes)), rel=0.03),
        )

    categories = tokens_by_category(folder)
    expected = {
        ("category", category): compute_counts(notes)
        for category, notes in categories.items()
    }
    expected["all", None] = compute_counts(
        [note for notes in categories.values() for note in notes]
    )
    assert {
        row[:2]: row[2:] for row in rows(profiles.approx_vocabulary_size(spark, folder))
    } == expected


def assert_frequent_terms(spark, input_dir):
    counts = Counter(
        token
        for notes in tokens_by_category(input_dir).values()
        for note in notes
        for token in note
    )
    actual = to_pandas(profiles.approx_frequent_terms(spark, input_dir), "term")
    total = counts.total()
    assert set(actual.total_tokens) == {total}
    assert {term for term, n in counts.items() if n >= 0.001 * total} <= set(
        actual.index
    )
    for term, estimate in actual.approx_count.items():
        assert (
            counts[term] >= 0.0005 * total
            and abs(estimate - counts[term]) <= 0.00025 * total
        )


def test_frequent_terms(spark, folder):
    assert_frequent_terms(spark, folder)


def test_frequent_terms_when_vocabulary_exceeds_sketch_capacity(spark, make_input):
    texts = [
        " ".join(
            [f"common{i % 7} uncommon{i % 50}", *(f"rare{i}x{j}" for j in range(100))]
        )
        for i in range(3000)
    ]
    assert_frequent_terms(
        spark,
        make_input(
            noteevents=[{"row_id": i, "text": text} for i, text in enumerate(texts)]
        ),
    )
