"""Tests for the hypertension study: regressions against exact optima, and networks against a reference LSTM."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from tests import brute_force, odd_records
from tests.brute_force import lstm_probability
from tests.support import (
    assert_same_rows,
    query,
    rows,
    sql_file,
    stopped_at,
    snapshot_data_files,
    to_pandas,
)
from wardlens.models.lstm import networks_from_table
from wardlens.plans.hypertension import features, regressions, sequences, study
from wardlens.sources.schemas import VITALS


def fit_reference_regressions(data_dir):
    """Yield the name, reference model, training row count and scored test rows for each feature set."""
    matrix = (
        query(data_dir, sql_file(features.vital_feature_matrix).read_text())
        .set_index("hadm_id")
        .sort_index()
    )
    for name, columns in features.FEATURE_SETS.items():
        cohort = brute_force.complete(matrix, columns, "hypertension")
        model = brute_force.RidgeLogisticRegression(
            cohort[cohort.train == 1], columns, columns, "hypertension", 3.0
        )
        yield name, model, (cohort.train == 1).sum(), cohort[cohort.train == 0].assign(
            p=model.probability
        )


@pytest.fixture(scope="module")
def odd_study(spark, odd_dir, tmp_path_factory):
    """Return the output directory of an uninterrupted run on the edge-case tables."""
    output_dir = tmp_path_factory.mktemp("study")
    study.hypertension_study_run(spark, odd_dir, output_dir)
    return output_dir


def test_saved_networks_reproduce_saved_scores(spark, odd_dir, odd_study):
    networks = networks_from_table(
        sequences.stored_networks(spark, odd_dir, odd_study), "vital"
    )
    series = brute_force.load_vital_series(odd_dir).query("hypertension in (0, 1)")
    for job, train_flag in (
        (sequences.sequence_risk_model, 0),
        (sequences.training_series_scores, 1),
    ):
        actual, expected = (
            to_pandas(job(spark, odd_dir, odd_study), "vital", "hadm_id"),
            series[series.train == train_flag],
        )
        assert list(actual.index) == list(expected.index)
        assert list(actual.n_readings) == list(expected.readings.map(len))
        expected_probs = [
            lstm_probability(networks[vital], values)
            for (vital, _), values in expected.readings.items()
        ]
        assert_allclose(actual.probability, expected_probs, rtol=1e-9)
    scaling_stats = query(
        odd_dir,
        """SELECT itemid, avg(valuenum), stddev_samp(valuenum) FROM hypertension_charts
           JOIN hypertension_patients USING (hadm_id) WHERE train = 1 AND isfinite(valuenum) GROUP BY itemid""",
    ).set_index("itemid")
    for item_id, vital in VITALS.items():
        assert_allclose(
            [networks[vital].mean, networks[vital].deviation],
            scaling_stats.loc[item_id],
        )
    assert sequences.lstm_fit_and_save(spark, odd_dir, odd_study).count() == 4 * 4385


def test_final_epoch_metrics_match_trained_networks(spark, odd_dir, odd_study):
    history = to_pandas(
        sequences.lstm_training_history(spark, odd_dir, odd_study), "epoch", "vital"
    )
    assert list(history.index.unique("epoch")) == [0, 1, 2, 3, 4, 5]
    for vital, scores in to_pandas(
        sequences.training_series_scores(spark, odd_dir, odd_study)
    ).groupby("vital"):
        loss = -np.log(
            np.where(
                scores.hypertension == 1, scores.probability, 1 - scores.probability
            )
        ).mean()
        accuracy = (scores.predicted == scores.hypertension).mean()
        assert_allclose(
            history.loc[5, vital],
            [len(scores), scores.n_readings.sum(), loss, accuracy],
        )


def test_network_ensemble_averages_available_vitals(spark, odd_dir, odd_study):
    scores = to_pandas(
        sequences.sequence_risk_model(spark, odd_dir, odd_study), "hadm_id", "vital"
    )
    probs_by_vital = scores.probability.unstack()
    actual = to_pandas(
        sequences.vital_sequence_ensemble(spark, odd_dir, odd_study), "hadm_id"
    )
    assert_allclose(actual[[f"p_{vital}" for vital in probs_by_vital]], probs_by_vital)
    assert_allclose(actual.probability, probs_by_vital.mean(axis=1))
    assert list(actual.n_vitals) == list(probs_by_vital.count(axis=1))
    metrics = spark.read.parquet(f"{odd_study}/lstm/ensemble/metrics").first()
    assert metrics.auc == pytest.approx(
        brute_force.auc(actual.probability, actual.hypertension)
    )
    assert metrics.f1 == pytest.approx(
        brute_force.f1(actual.predicted, actual.hypertension)
    )


def test_cohort_reading_counts_reconcile_with_source(spark, odd_dir, odd_study):
    cohort = to_pandas(spark.read.parquet(f"{odd_study}/lstm/cohort"))
    charts = query(odd_dir, "FROM hypertension_charts")
    assert (
        cohort.n_readings.sum() + cohort.n_missing_values.sum()
        == charts.itemid.isin(VITALS).sum()
    )
    assert set(cohort.status) == {"train", "test", "no_split", "no_label", "too_short"}


def test_report_metrics_match_saved_predictions(spark, odd_dir, odd_study):
    report = to_pandas(
        study.hypertension_study_run(spark, odd_dir, odd_study), "model", "feature_set"
    )
    assert len(report) == 9
    for model, group_col, cutoff in (
        ("regression", "feature_set", 0.4),
        ("lstm", "vital", 0.5),
    ):
        for feature_set, preds in to_pandas(
            spark.read.parquet(f"{odd_study}/{model}/predictions")
        ).groupby(group_col):
            labels = preds.hypertension
            auc = brute_force.auc(preds.probability, labels)
            f1 = brute_force.f1(preds.probability > cutoff, labels)
            assert_allclose(
                report.loc[model, feature_set].drop("n_train"),
                [len(preds), labels.sum(), cutoff, auc, f1],
            )
    train_series = brute_force.load_vital_series(odd_dir).query(
        "train == 1 and hypertension in (0, 1)"
    )
    assert (
        report.n_train["lstm"].to_dict()
        == train_series.groupby("vital").size().to_dict()
    )


def test_run_resumed_between_epochs_matches_uninterrupted_run(
    spark, odd_dir, odd_study, tmp_path
):
    with stopped_at("epoch_3"):
        study.hypertension_study_run(spark, odd_dir, tmp_path)
    files_before_resume = snapshot_data_files(tmp_path)
    assert (tmp_path / "lstm/training/epoch_2").exists()
    assert_same_rows(
        study.hypertension_study_run(spark, odd_dir, tmp_path),
        spark.read.parquet(f"{odd_study}/report"),
    )
    assert files_before_resume < snapshot_data_files(tmp_path)
    resumed_df, baseline_df = (
        spark.read.parquet(f"{output_dir}/lstm/networks")
        for output_dir in (tmp_path, odd_study)
    )
    assert rows(resumed_df) == rows(baseline_df)


def test_training_is_independent_of_test_rows_and_row_order(
    spark, odd_study, make_input
):
    tables = odd_records.tables()
    train_ids = {
        hadm_id
        for hadm_id, train_flag, _ in tables["hypertension_patients"]
        if train_flag == 1
    }
    charts = reversed(tables["hypertension_charts"])
    tables["hypertension_charts"] = [
        row if row[0] in train_ids else (*row[:3], 1e6) for row in charts
    ]
    retrained_df = sequences.stored_networks(spark, make_input(**tables))
    assert_same_rows(
        retrained_df, spark.read.parquet(f"{odd_study}/lstm/networks"), 1e-12
    )


def test_vital_without_training_series_is_counted_but_not_scored(spark, make_input):
    charts = [(hadm_id, 220045, None, 80.0) for hadm_id in (1, 1, 2, 2, 3, 3)] + [
        (3, 220210, None, 20.0)
    ] * 2
    data_dir = make_input(
        hypertension_patients=[(1, 1, 0), (2, 1, 1), (3, 0, 1)],
        hypertension_charts=charts,
    )
    report = to_pandas(
        study.hypertension_study_run(spark, data_dir), "model", "feature_set"
    )
    for model in ("regression", "lstm"):
        assert list(
            report.loc[(model, "rbpm"), ["n_train", "n_test", "n_positive"]]
        ) == [0, 1, 1]
        assert report.loc[(model, "rbpm"), ["auc", "f1"]].isna().all()
        assert report.f1[model, "heartrate"] in (0, 1)


def test_networks_are_competitive_with_summary_statistic_baselines(
    spark, large_sample_dir, tmp_path
):
    series = brute_force.load_vital_series(large_sample_dir).query(
        "hypertension in (0, 1)"
    )
    test_scores = to_pandas(
        sequences.sequence_risk_model(spark, large_sample_dir, tmp_path),
        "vital",
        "hadm_id",
    )
    train_scores = to_pandas(
        sequences.training_series_scores(spark, large_sample_dir, tmp_path),
        "vital",
        "hadm_id",
    )
    losses = to_pandas(
        sequences.lstm_training_history(spark, large_sample_dir, tmp_path),
        "vital",
        "epoch",
    ).loss

    def compute_baseline_auc(scores, summary_fn):
        return brute_force.auc(
            series.readings[scores.index].map(summary_fn), scores.hypertension
        )

    baseline_gains = []
    for vital in VITALS.values():
        test = test_scores.loc[[vital]]
        train = train_scores.loc[[vital]]
        baseline_gains.append(
            max(
                compute_baseline_auc(test, np.mean),
                compute_baseline_auc(test, lambda v: v[-1] - v[0]),
            )
            - 0.5
        )
        if baseline_gains[-1] > 0.1:
            assert (
                brute_force.auc(test.probability, test.hypertension) - 0.5
                > 0.8 * baseline_gains[-1]
            )
        assert (
            brute_force.auc(train.probability, train.hypertension)
            > compute_baseline_auc(train, np.mean) - 0.03
        )
        base_rate = train.hypertension.mean()
        assert losses[vital, 5] < min(
            losses[vital, 0],
            0.002
            - base_rate * np.log(base_rate)
            - (1 - base_rate) * np.log(1 - base_rate),
        )
    assert max(baseline_gains) > 0.1
