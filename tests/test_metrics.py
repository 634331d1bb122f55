"""Tests for metrics against hand-computed values, and against brute force on a larger dataset with tied scores."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_same_rows, rows, to_pandas
from wardlens.functions.numeric import threshold_label
from wardlens.operators import estimates, metrics
from wardlens.session import create_local_dataframe

PREDICTIONS_SCHEMA = "model string, probability double, label int"


@pytest.fixture(scope="module")
def seven(spark):
    """Return seven valid predictions, with a tie and scores exactly on both cutoffs, plus invalid rows to skip."""
    valid_rows = [(0.9, 1), (0.8, 1), (0.7, 1), (0.5, 0), (0.5, 1), (0.4, 0), (0.1, 0)]
    invalid_rows = [(None, 1), (math.nan, 0), (0.6, None), (0.6, 2)]
    return create_local_dataframe(
        spark, [("m", *row) for row in valid_rows + invalid_rows], PREDICTIONS_SCHEMA
    )


@pytest.fixture(scope="module")
def many(spark):
    """Return scores, labels and their DataFrame. A third of the scores are tied, and a few are extreme outliers."""
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 4000)
    is_tied = rng.random(4000) < 1 / 3
    scores = np.where(
        is_tied,
        0.5,
        rng.normal(labels).round(3) * rng.choice([1, 1e9], 4000, p=[0.99, 0.01]),
    )
    return (
        scores,
        labels,
        create_local_dataframe(
            spark,
            [("m", *row) for row in zip(scores.tolist(), labels.tolist())],
            PREDICTIONS_SCHEMA,
        ),
    )


def test_summary_metrics_match_hand_computed_values(seven):
    expected = [(4, 3, 3.9 / 7, 11.5 / 12, 3, 0, 1, 3, 6 / 7, 6 / 7)]
    assert_same_rows(metrics.evaluate(seven, [], "label"), expected)
    assert metrics.evaluate(seven, [], "label", cutoff=0.4).first().f1 == pytest.approx(
        8 / 9
    )
    thresholded_df = seven.where("probability <= 1").withColumn(
        "predicted", threshold_label(F.col("probability"), 0.4)
    )
    assert_same_rows(
        metrics.confusion_metrics(thresholded_df, [], "label"),
        [(4, 1, 0, 2, 6 / 7, 8 / 9)],
    )


def test_undefined_metrics(seven):
    assert (
        metrics.evaluate(seven.where("label = 1"), ["model"], "label").first().auc
        is None
    )
    assert rows(metrics.evaluate(seven.where("label = 5"), [], "label")) == [
        (0, 0, None, None, 0, 0, 0, 0, None, 0)
    ]
    assert rows(
        estimates.bootstrap_auc(seven.where("label = 1"), "label", "probability")
    ) == [(4, 0, None, None, None)]


def test_roc_curve_matches_hand_computed_points(seven):
    roc_df = metrics.roc_points(seven, "model", ["m", "unscored"], "label").select(
        "model", "point", "fpr", "tpr"
    )
    points = [(0.0, 0.0), (0.0, 0.25), (0.0, 0.75), (1 / 3, 1.0), (1.0, 1.0)]
    assert_same_rows(
        roc_df,
        [
            *(("m", i, *point) for i, point in enumerate(points)),
            ("unscored", 0, None, None),
        ],
    )
    assert (
        metrics.roc_points(
            seven, "model", ["m"], "label", drop_intermediate=False
        ).count()
        == 7
    )


def test_auc_matches_brute_force_across_score_buckets(many):
    scores, labels, df = many
    expected_auc = brute_force.auc(scores, labels)
    assert metrics.evaluate(df, ["model"], "label").first().auc == pytest.approx(
        expected_auc, abs=1e-12
    )
    curve = to_pandas(metrics.roc_points(df, "model", ["m"], "label"), "point")
    assert list(curve.index) == list(range(len(curve)))
    assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(expected_auc, abs=1e-12)
    approx_df = estimates.approx_auc(df, "model", "label", "probability")
    assert rows(approx_df) == [
        ("m", labels.sum(), (1 - labels).sum(), pytest.approx(expected_auc, abs=0.004))
    ]


def test_bootstrap_interval_matches_analytic_interval_and_is_deterministic(
    many, monkeypatch
):
    monkeypatch.setattr(estimates, "SCORES_PER_STRETCH", 300)
    scores, labels, df = many
    concordance = (
        np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])) + 1
    ) / 2
    std_error = math.sqrt(
        sum(
            concordance.mean(axis=axis).var(ddof=1) / concordance.shape[1 - axis]
            for axis in (0, 1)
        )
    )
    actual = estimates.bootstrap_auc(df, "label", "probability").first()
    assert actual.auc == pytest.approx(concordance.mean(), abs=1e-12)
    analytic_interval = concordance.mean() + np.array([-1.96, 1.96]) * std_error
    assert [actual.auc_low, actual.auc_high] == pytest.approx(
        analytic_interval, abs=0.7 * std_error
    )
    assert (
        estimates.bootstrap_auc(df.repartition(3), "label", "probability").first()
        == actual
    )
