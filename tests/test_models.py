"""Tests for the model solvers on synthetic data, including code paths used only for very large inputs."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests import brute_force
from tests.support import assert_same_rows, to_pandas, traced_memory
from wardlens.models import logistic, lstm, lstm_cell, lstm_training
from wardlens.models.logistic import LinearModel, RegressionSpec, fit_logistic
from wardlens.operators import series
from wardlens.plans.hypertension.sequences import score_admissions, vital_segments
from wardlens.session import create_local_dataframe
from wardlens.sources.results import ResultStore
from wardlens.sources.tables import read_table

SEGMENTS_SCHEMA = "vital string, id long, label int, segment long, n_readings long, readings array<double>"


@pytest.mark.parametrize("max_collected", [0, 64])
def test_newton_solver_matches_mllib(spark, monkeypatch, max_collected):
    monkeypatch.setattr(logistic, "MAX_TASKS_COLLECTED", max_collected)
    rng = np.random.default_rng(0)
    x = pd.DataFrame(rng.normal(size=(400, 3)) * [1, 30, 0.1], columns=list("abc"))
    df = spark.createDataFrame(
        x.assign(
            label=(rng.random(400) < brute_force.sigmoid(x @ [1, -0.05, 4] - 1)) * 1
        )
    )
    model = fit_logistic(
        df, "label", {"m": RegressionSpec("abc", (), 3.0, F.lit(True))}
    )["m"]
    features_df = VectorAssembler(
        inputCols=list("abc"), outputCol="features"
    ).transform(df)
    mllib_model = LogisticRegression(
        regParam=1 / (3 * 400), standardization=False, tol=1e-12
    ).fit(features_df)
    assert_allclose(
        [*model.weights.values(), model.intercept],
        [*mllib_model.coefficients, mllib_model.intercept],
        atol=1e-6,
    )
    assert LinearModel.from_table(model.to_table(spark), df.columns) == model


def test_newton_solver_converges_on_separable_data_with_outliers(spark):
    values = [
        (0, -1.0, 0.0),
        (0, -2.0, 1e4),
        (1, 1.0, 1.0),
        (1, 300.0, 2.0),
        (1, 2.0, -50.0),
    ] * 20
    df = create_local_dataframe(spark, values, "label int, a double, b double")
    model = fit_logistic(
        df, "label", {"m": RegressionSpec("ab", (), 1000.0, F.lit(True))}
    )["m"]
    y = np.array(values)[:, 0]
    x = np.array(values)[:, 1:]
    weights = np.array(list(model.weights.values()))
    residual = brute_force.sigmoid(x @ weights + model.intercept) - y
    assert_allclose(1000 * x.T @ residual + weights, 0, atol=1e-4)


def test_lstm_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = lstm_cell.initialize_weights(0).astype(float)
    batch = [rng.normal(size=n) for n in (3, 7, 1, 7)]
    labels = np.array([0, 1, 1, 0])
    initial_states = rng.normal(size=(4, 64))

    def compute_loss(w):
        logits = lstm_cell.compute_logits(
            w, lstm_cell.compute_final_states(w, batch, initial_states)
        )
        return (np.logaddexp(0, logits) - labels * logits).sum()

    gradient, _ = lstm_cell.compute_loss_gradients(
        weights, batch, labels, initial_states
    )
    for tensor_index in range(len(lstm_cell.TENSOR_SIZES)):
        delta = np.zeros_like(weights)
        view = lstm_cell.split_tensors(delta)[tensor_index]
        view[:] = 1e-6 * rng.normal(size=view.size)
        assert gradient @ delta == pytest.approx(
            (compute_loss(weights + delta) - compute_loss(weights - delta)) / 2,
            rel=1e-5,
            abs=0,
        )


@pytest.mark.parametrize("forget_bias", [1.0, 20.0])
def test_segmenting_preserves_scores_even_with_saturated_forget_gate(
    spark, odd_dir, monkeypatch, forget_bias
):
    monkeypatch.setattr(series, "SEGMENT_READINGS", 16)
    weights = lstm_cell.initialize_weights(0)
    lstm_cell.split_tensors(weights)[2][32:64] = forget_bias
    network = lstm.Network(weights, 65.0, 5000.0)
    full_series = brute_force.load_vital_series(odd_dir).readings[["heartrate"]]
    assert full_series.map(len).max() > 4 * 16
    scores_df = score_admissions(
        read_table(spark, odd_dir, "hypertension_charts"), {"heartrate": network}
    )
    assert_same_rows(
        scores_df,
        [
            (*key, len(v), brute_force.lstm_probability(network, v))
            for key, v in full_series.items()
        ],
    )


def make_segments_df(spark, full_series: list, labels, segment_size: int):
    """Split series into a DataFrame of segments, numbered backwards so the last segment of each series is 0."""
    segments = [
        (
            "v",
            i,
            int(labels[i]),
            segment,
            len(values),
            values[max(0, end - segment_size) : end].tolist(),
        )
        for i, values in enumerate(full_series)
        for segment, end in enumerate(range(len(values), 0, -segment_size))
    ]
    return create_local_dataframe(spark, segments, SEGMENTS_SCHEMA)


@pytest.mark.parametrize("forget_bias", [-3.0, 20.0])
def test_gradient_backpropagates_through_all_segments(spark, forget_bias):
    weights = lstm_cell.initialize_weights(0).astype(float)
    rng = np.random.default_rng(0)
    lstm_cell.split_tensors(weights)[2][32:64] = forget_bias
    full_series = [rng.normal(size=n) for n in (4, 17, 30, 200)]
    labels = np.array([0, 1, 0, 1])
    segments_df = make_segments_df(spark, full_series, labels, 8).withColumns(
        {"shard": F.lit(0), "key": F.col("id")}
    )
    sorted_rows = lstm_training.sort_into_batches(
        segments_df, lstm_training.TrainingSchedule(), epoch=1
    ).collect()
    stream = (
        lstm_training.Segment(0, r.step, r.turn, r.key, r.label, np.array(r.readings))
        for r in sorted_rows
    )
    gradient, n_series = lstm_training.compute_batch_gradient(weights, stream)
    assert_allclose(
        gradient,
        lstm_cell.compute_loss_gradients(
            weights, full_series, labels, np.zeros((4, 64))
        )[0],
        atol=1e-10,
    )
    assert n_series == 4


def test_segmenting_preserves_trained_weights_on_edge_case_series(
    spark, odd_dir, monkeypatch
):
    def fit_weights() -> np.ndarray:
        segments_df = vital_segments(read_table(spark, odd_dir, "hypertension_charts"))
        assert not segments_df.where(
            "vital = 'heartrate' AND n_readings > 40"
        ).isEmpty()
        labelled_df = segments_df.withColumn("label", F.col("hadm_id") % 2)
        scaling_stats = {"heartrate": (65.0, 50.0)}
        schedule = lstm_training.TrainingSchedule(epochs=1)
        history = lstm_training.fit_networks(
            labelled_df, "vital", "hadm_id", "label", scaling_stats, schedule=schedule
        )
        return history[-1]["heartrate"].weights

    expected = fit_weights()
    monkeypatch.setattr(series, "SEGMENT_READINGS", 32)
    assert_allclose(fit_weights(), expected, atol=1e-6)


def test_streaming_segments_matches_full_series_training_without_extra_spark_jobs(
    spark,
):
    rng = np.random.default_rng(0)
    sc = spark.sparkContext
    full_series = [rng.normal(size=n) for n in rng.geometric(0.03, 600)]
    labels = rng.integers(0, 2, 600)

    def fit_and_count_jobs(segment_size: int) -> tuple[np.ndarray, int]:
        segments_df = make_segments_df(spark, full_series, labels, segment_size)
        job_group = f"segments of {segment_size}"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        history = lstm_training.fit_networks(
            segments_df, "vital", "id", "label", {"v": (0.0, 1.0)}
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
        return history[-1]["v"].weights, len(
            sc.statusTracker().getJobIdsForGroup(job_group)
        )

    (expected, n_jobs), (streamed, n_jobs_streamed) = fit_and_count_jobs(
        1000
    ), fit_and_count_jobs(10)
    assert np.abs(expected - lstm_cell.initialize_weights(0)).max() > 0.1
    assert_allclose(streamed, expected, atol=1e-6)
    assert (
        max(n_jobs, n_jobs_streamed) <= 6 + 2 * lstm_training.TrainingSchedule().epochs
    )


def test_peak_task_memory_stays_bounded_for_long_series():
    weights = lstm_cell.initialize_weights(0)
    rng = np.random.default_rng(0)
    lstm_cell.split_tensors(weights)[2][32:64] = 20.0

    def measure_peak_bytes(n_segments: int) -> int:
        stream = (
            lstm_training.Segment(0, 0, position, 0, 1, rng.random(256))
            for position in range(1 - n_segments, n_segments)
        )
        with traced_memory() as get_peak_bytes:
            lstm_training.compute_batch_gradient(weights, stream)
            return get_peak_bytes()

    assert measure_peak_bytes(40) < 1.2 * measure_peak_bytes(2)


def test_batch_size_stays_constant_as_shards_and_steps_grow(spark, tmp_path):
    steps = {}
    for n_series in (640, 64_000):
        raw_df = spark.range(n_series).selectExpr(
            "'v'", "id", "int(id % 2)", "0L", "2L", "array(0D, 1D)"
        )
        segments_df = raw_df.toDF(*StructType.fromDDL(SEGMENTS_SCHEMA).names)
        checkpoints = ResultStore(spark, tmp_path / str(n_series))
        lstm_training.fit_networks(
            segments_df,
            "vital",
            "id",
            "label",
            {"v": (0, 1)},
            checkpoints,
            lstm_training.TrainingSchedule(1),
        )
        steps[n_series] = checkpoints.read("epoch_1").first().steps
        assert (
            0
            <= steps[n_series] - n_series / lstm_training.shard_count(n_series) / 32
            < 1.1
        )
    assert (lstm_training.shard_count(640), lstm_training.shard_count(64_000)) == (
        2,
        4,
    ) and steps[64_000] > 500


@pytest.mark.parametrize("shortest", [25, 55])
def test_network_learns_long_range_dependency_on_first_reading(spark, shortest):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 8000)
    full_series = [
        85 + 15 * rng.normal(size=rng.integers(shortest, shortest + 10)) for _ in labels
    ]
    for values, label in zip(full_series, labels):
        values[0] += 15 * (-0.7 if label else 0.7)
    segments_df = create_local_dataframe(
        spark,
        [("v", i, labels[i], 0, len(v), v) for i, v in enumerate(full_series)],
        SEGMENTS_SCHEMA,
    )
    networks = lstm_training.fit_networks(
        segments_df.where("id < 6000"), "vital", "id", "label", {"v": (85, 15)}
    )[-1]
    test_scores = to_pandas(
        lstm.score_series(segments_df.where("id >= 6000"), networks, "vital", "id"),
        "id",
    )
    net_change = test_scores.index.to_series().map(
        lambda i: full_series[i][-1] - full_series[i][0]
    )
    model_gain, baseline_gain = (
        brute_force.auc(score, test_scores.label) - 0.5
        for score in (test_scores.probability, net_change)
    )
    assert model_gain > 0.75 * baseline_gain > 0.15


def test_loading_network_with_missing_weights_raises(spark):
    networks_df = lstm.networks_to_table(
        spark, {"a": lstm.Network(lstm_cell.initialize_weights(0), 1.0, 2.0)}, "vital"
    )
    restored = lstm.networks_from_table(networks_df.orderBy("value"), "vital")["a"]
    assert (
        list(restored.weights) == list(lstm_cell.initialize_weights(0))
        and restored.deviation == 2
    )
    with pytest.raises(ValueError, match="each weight"):
        lstm.networks_from_table(networks_df.where("position != 7"), "vital")


def test_sharded_training_learns_temporal_order(spark, monkeypatch):
    monkeypatch.setattr(lstm_training, "SHARDING_SERIES", 200)
    rng = np.random.default_rng(0)
    ascending = [
        np.sort(rng.normal(size=rng.integers(4, 12))).tolist() for _ in range(701)
    ]
    rows = [
        ("v", i, i % 2, 0, len(values), values if i % 2 else values[::-1])
        for i, values in enumerate(ascending)
    ]
    # Include one training series that is split into two segments.
    segments_df = create_local_dataframe(
        spark,
        [*rows, ("v", -1, 1, 1, 3, [-5.0]), ("v", -1, 1, 0, 3, [-4.0, 1.0])],
        SEGMENTS_SCHEMA,
    )
    history = lstm_training.fit_networks(
        segments_df.where("id < 600"), "vital", "id", "label", {"v": (0.0, 1.0)}
    )
    test_scores = to_pandas(
        lstm.score_series(segments_df.where("id >= 600"), history[-1], "vital", "id"),
        "id",
    )
    assert len(history) == 6 and len(test_scores) == 101
    assert ((test_scores.probability > 0.5) == test_scores.label).mean() > 0.9
