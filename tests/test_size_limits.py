"""Test that jobs return the same rows when lowered size limits force the large-input code paths."""

import pytest

from tests.support import assert_same_rows
from wardlens.models import logistic, sparse_logistic, topic_training, topics
from wardlens.operators import joins, ordering, series, terms
from wardlens.plans.jobs import discover_jobs

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
LOWERED_LIMITS = [
    (joins, "MAX_BROADCAST_ROWS", 0),
    (joins, "TILE_ROWS", 4),
    (ordering, "MAX_UNCUT_ROWS", 10),
    (series, "SEGMENT_READINGS", 10),
    (terms, "MAX_BROADCAST_BYTES", 500),
    (logistic, "MAX_TASKS_COLLECTED", 0),
    (sparse_logistic, "TILE_DOCUMENTS", 30),
    (topic_training, "LANE_TOKENS", 1),
    (topics, "MAX_BROADCAST_BYTES", 0),
    (topics, "MAX_BLOCK_TOKENS", 100),
]


@pytest.mark.parametrize(
    "name",
    [
        "stay_with_summary",
        "patient_vital_timeline",
        "ordered_sequences",
        "decoded_bag_of_words",
        "note_top_terms",
        "unseen_term_coverage",
        "note_risk_labels",
        "ensemble_risk_model",
        "first_day_vital_features",
        "vital_model_weights",
        "stored_networks",
        "sequence_risk_model",
        "note_topic_mixtures",
        "best_topic_count",
    ],
)
def test_lowered_limits_preserve_results(spark, odd_dir, monkeypatch, request, name):
    job = discover_jobs()[name]
    expected = job(spark, odd_dir).toArrow()
    for limit in LOWERED_LIMITS:
        monkeypatch.setattr(*limit)
    request.addfinalizer(lambda: spark.conf.unset(ARROW_BATCH_SIZE_KEY))
    spark.conf.set(ARROW_BATCH_SIZE_KEY, "7")
    assert_same_rows(job(spark, odd_dir), expected, 1e-5)
