"""Tests for scoring with a text model whose vocabulary is too large to broadcast."""

import numpy as np

from tests.support import rows
from wardlens.models.text_model import TextModel
from wardlens.operators import terms
from wardlens.session import create_local_dataframe
from wardlens.sources.results import work_table


def test_large_vocabulary_gives_same_scores_and_persists_only_rare_terms(
    spark, monkeypatch
):
    # Synthetic model and notes: each note has 30 frequent terms, one rare term twice, and an out-of-vocabulary term.
    rng = np.random.default_rng(0)
    frequent_terms = [f"often{i:02}" for i in range(30)]
    model_rows = [
        (term, 100, 1 + rng.random(), rng.normal()) for term in frequent_terms
    ]
    model_rows += [
        (f"rare{i:03}", 1, 5 + rng.random(), rng.normal()) for i in range(100)
    ]
    model_df = create_local_dataframe(
        spark, model_rows, "term string, doc_freq long, idf double, weight double"
    )
    texts = [
        (i, " ".join([*frequent_terms, f"rare{i:03} rare{i:03} new{i}"]))
        for i in range(100)
    ]
    texts += [
        texts[0],
        (None, "often01 rare002"),
        (100, None),
        (101, "rare007"),
        (102, "unknown"),
    ]
    notes = create_local_dataframe(spark, texts, "id int, note string")

    def score_notes() -> list[tuple]:
        return rows(
            TextModel(model_df, terms.Vocabulary(model_df), -1.0, 100, []).score(
                notes, "note"
            )
        )

    expected, persisted_dfs = score_notes(), []
    monkeypatch.setattr(terms, "MAX_BROADCAST_BYTES", 30 * 55)
    monkeypatch.setattr(
        terms,
        "work_table",
        lambda df: persisted_dfs.append(work_table(df)) or persisted_dfs[-1],
    )
    assert score_notes() == expected and len(expected) == 104
    assert sum(df.count() for df in persisted_dfs) <= 3 * len(texts)
