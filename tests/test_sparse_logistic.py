"""Tests that the L1 solver finds the same optimum for any document and term partitioning, keeping weights in tables."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose

from tests import brute_force
from tests.support import rows, stopped_at, snapshot_data_files, to_pandas
from wardlens.models import sparse_blocks, sparse_logistic
from wardlens.models.text_model import TextModel, fit_text_model
from wardlens.plans.mortality.study import ensemble_risk_model
from wardlens.plans.mortality.text import (
    note_model_table,
    read_notes,
    text_model_weights,
)
from wardlens.session import create_local_dataframe
from wardlens.sources.results import ResultStore
from wardlens.sources.tables import read_stop_words

NOTES_SCHEMA = "id int, label int, note string"
STRENGTH = 10.0


@pytest.fixture(scope="module")
def exact(odd_dir) -> brute_force.NoteModel:
    return brute_force.NoteModel(odd_dir)


def test_single_term_active_set_converges_to_optimum_in_few_passes(
    spark, odd_dir, exact, monkeypatch
):
    monkeypatch.setattr(sparse_logistic, "FIRST_ACTIVE_TERMS", 1)
    actual = to_pandas(note_model_table(spark, odd_dir), "term")
    assert_allclose(actual.weight.drop("(intercept)"), exact.weights, atol=2e-3)
    assert actual.iterations["(intercept)"] <= 8


def fit_weakly_regularised_model(spark, data_dir: str):
    """Fit the note model with inverse regularisation ``STRENGTH``, so most terms get a nonzero weight."""
    train_df = read_notes(spark, data_dir).where("train = 1")
    stop_words = read_stop_words(spark, data_dir)
    return to_pandas(
        fit_text_model(
            train_df, "note_id", "chartext", "mort_icu", stop_words, STRENGTH
        ),
        "term",
    )


def test_active_set_grows_to_dozens_of_terms_without_restarting(
    spark, odd_dir, exact, monkeypatch
):
    monkeypatch.setattr(sparse_logistic, "FIRST_ACTIVE_TERMS", 1)
    actual, (weights, intercept) = fit_weakly_regularised_model(
        spark, odd_dir
    ), brute_force.fit_l1_logistic(exact.x, exact.y, STRENGTH)
    # Terms that always co-occur can split their weight arbitrarily, so only the log-odds are unique.
    margins = exact.x @ actual.weight.drop("(intercept)") + actual.weight["(intercept)"]
    assert_allclose(margins, exact.x @ weights + intercept, atol=1e-4)
    assert actual.iterations["(intercept)"] <= 12 and np.count_nonzero(weights) >= 24


def test_converges_to_same_optimum_with_many_tiles_groups_and_blocks(
    spark, odd_dir, exact, monkeypatch
):
    for name, limit in {
        "TILE_DOCUMENTS": 25,
        "GROUP_TERMS": 15,
        "BLOCK_TERMS": 4,
        "REPORTS_PER_TASK": 3,
    }.items():
        monkeypatch.setattr(sparse_logistic, name, limit)
    weights = fit_weakly_regularised_model(spark, odd_dir).weight
    intercept = weights.pop("(intercept)")

    def objective(weights, intercept) -> float:
        margin = exact.x @ weights + intercept
        return (
            STRENGTH * (np.logaddexp(0, margin) - exact.y * margin).sum()
            + np.abs(weights).sum()
        )

    min_objective = objective(*brute_force.fit_l1_logistic(exact.x, exact.y, STRENGTH))
    assert objective(weights, intercept) == pytest.approx(min_objective, rel=1e-5)
    gradient = (
        STRENGTH
        * exact.x.T
        @ (brute_force.sigmoid(exact.x @ weights + intercept) - exact.y)
    )
    assert np.abs(gradient).max() < 1.02 and not weights[np.abs(gradient) < 0.98].any()


@pytest.mark.parametrize("group_terms", [250, 1000])
def test_converges_in_few_passes_with_dozens_of_term_blocks(
    spark, monkeypatch, group_terms
):
    for name, limit in {
        "GROUP_TERMS": group_terms,
        "BLOCK_TERMS": 4,
        "MAX_ITERATIONS": 20,
    }.items():
        monkeypatch.setattr(sparse_logistic, name, limit)
    # Synthetic notes with about 40 words each from a 600-word vocabulary. Every word affects the label.
    rng = np.random.default_rng(0)
    word_mask = rng.random((4000, 600)) < 1 / 15
    words = np.array([f"word{i}" for i in range(600)])
    labels = (
        rng.random(4000) < brute_force.sigmoid(word_mask @ rng.normal(0, 0.4, 600))
    ).astype(int)
    notes = create_local_dataframe(
        spark,
        zip(range(4000), labels.tolist(), (" ".join(words[row]) for row in word_mask)),
        NOTES_SCHEMA,
    )
    actual = to_pandas(fit_text_model(notes, "id", "note", "label", []), "term").weight
    x = word_mask * (np.log(4001 / (1 + word_mask.sum(axis=0))) + 1)
    weights = actual[words].to_numpy()
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    residuals = brute_force.sigmoid(x @ weights + actual["(intercept)"]) - labels
    gradient = x.T @ residuals
    is_nonzero = weights != 0
    assert (
        is_nonzero.sum() > 200
        and abs(residuals.sum()) <= 0.01
        and np.abs(gradient).max() <= 1.01
    )
    assert_allclose(gradient[is_nonzero], -np.sign(weights[is_nonzero]), atol=0.01)


def notes_with_repeated_words(spark, n_notes: int, n_words: int):
    """Generate notes of ``n_words`` words sampled with replacement. ``word0`` predicts the label; some notes are null."""
    rng = np.random.default_rng(1)
    word_ids = rng.integers(n_words, size=(n_notes, n_words))
    labels = (
        (
            rng.random(n_notes)
            < brute_force.sigmoid(2.0 * (word_ids == 0).sum(axis=1) - 2)
        )
        .astype(int)
        .tolist()
    )
    texts = [
        " ".join(f"word{word}" for word in words) if i % 50 else None
        for i, words in enumerate(word_ids)
    ]
    return create_local_dataframe(
        spark, zip(range(n_notes), labels, texts), NOTES_SCHEMA
    )


def test_packed_tiles_use_under_three_bytes_per_entry(spark, tmp_path):
    checkpoints = ResultStore(spark, tmp_path)
    with stopped_at("pass_1"):
        fit_text_model(
            notes_with_repeated_words(spark, 2000, 60),
            "id",
            "note",
            "label",
            [],
            progress=checkpoints,
        )
    (tiles_path,) = tmp_path.glob("*tiles")
    assert pq.read_table(tiles_path).nbytes < 3 * checkpoints.read("counts").count()


def test_one_tile_per_task_with_bundled_aggregation_gives_same_weights(
    spark, tmp_path, monkeypatch
):
    # The term in these synthetic notes gets a nonzero weight even though it is absent from most tiles.
    rare_term_notes = create_local_dataframe(
        spark, [(1000 + i, 1, "grave") for i in range(6)], NOTES_SCHEMA
    )
    notes = notes_with_repeated_words(spark, 394, 8).union(rare_term_notes)
    expected = to_pandas(fit_text_model(notes, "id", "note", "label", []), "term")
    monkeypatch.setattr(sparse_logistic, "TILE_DOCUMENTS", 10)
    # Without bundling, the 40 partial aggregates would be too many for one task to sum.
    monkeypatch.delattr(sparse_blocks, "merge_reports")
    actual = to_pandas(
        fit_text_model(
            notes, "id", "note", "label", [], progress=ResultStore(spark, tmp_path)
        ),
        "term",
    )
    assert_allclose(
        actual[["weight", "iterations"]], expected[["weight", "iterations"]], atol=1e-9
    )
    assert actual.weight["grave"] > 0
    assert [
        pq.read_metadata(part).num_rows for part in tmp_path.glob("*tiles/part-*")
    ] == [1] * 40


def test_partial_aggregates_store_each_term_id_once():
    # Synthetic notes with one unique term each. The terms span three groups.
    keys = np.arange(3000)
    ids = (keys // 1000 << sparse_blocks.POSITION_BITS) + keys % 1000 + 1
    labels = keys % 2
    entries = pa.record_batch(
        {"tile": keys * 0, "key": keys, "label": labels, "id": ids, "value": keys + 1.0}
    )
    tile = sparse_blocks.pack_tile(
        pa.Table.from_batches(sparse_blocks.parcel_entries([entries], 1))
    )
    initial_weights = pa.table(
        {"id": [0], "slot": pa.nulls(1, pa.int32()), "weight": [0.0]}
    )
    partial_sums = sparse_blocks.compute_bundle_sums(
        tile.append_column("bundle", [[0]]), initial_weights, 2.0
    )
    assert partial_sums.nbytes < 30 * len(ids)
    first, _, last = (
        sparse_blocks.Derivatives.of(partial_sums.take([group, group]))
        for group in range(3)
    )
    assert list(last.ids) == list(ids[2000:])
    assert_allclose(
        [last.slopes, last.moments, last.curvatures],
        [2 - 4 * labels[2000:], *np.ones((2, 1000))],
    )
    assert_allclose(
        [first.loss, first.variance, last.loss, last.variance],
        [12000 * np.log(2), 3000, 0, 3000],
    )


def test_entries_are_shuffled_to_tiles_in_few_chunks(spark, tmp_path, monkeypatch):
    def pack_with_row_count(chunks):
        return pack_tile(chunks).set_column(0, "tile", [np.int32([len(chunks)])])

    pack_tile = sparse_blocks.pack_tile
    checkpoints = ResultStore(spark, tmp_path)
    monkeypatch.setattr(sparse_blocks, "pack_tile", pack_with_row_count)
    with stopped_at("tiles", after=True):
        fit_text_model(
            notes_with_repeated_words(spark, 500, 60),
            "id",
            "note",
            "label",
            [],
            progress=checkpoints,
        )
    (n_chunks,) = checkpoints.read("packed_tiles").select("tile").first()
    assert n_chunks < checkpoints.read("counts").count() / 1000


def test_note_split_across_chunks_keeps_same_feature_vector(
    spark, monkeypatch, request
):
    notes = notes_with_repeated_words(spark, 200, 8)
    expected = to_pandas(
        fit_text_model(notes, "id", "note", "label", []), "term"
    ).weight
    monkeypatch.setattr(sparse_logistic, "PARCELLED_ENTRIES", 7)
    monkeypatch.setattr(sparse_logistic, "TILE_DOCUMENTS", 70)
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    actual = to_pandas(fit_text_model(notes, "id", "note", "label", []), "term").weight
    assert_allclose(actual, expected, atol=1e-9)
    assert actual["word0"] > 0


def test_fit_interrupted_during_quasi_newton_steps_resumes_to_same_weights(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sparse_logistic, "BLOCK_TERMS", 1)
    notes = create_local_dataframe(
        spark,
        [(i, int(i % 6 < i % 5), f"word{i % 5}") for i in range(300)],
        NOTES_SCHEMA,
    )

    def fit_weights(subdir: str):
        model = fit_text_model(
            notes,
            "id",
            "note",
            "label",
            [],
            progress=ResultStore(spark, tmp_path / subdir),
        )
        return to_pandas(model, "term").weight

    with stopped_at("pass_4"):
        fit_weights("stopped")
    files_before = snapshot_data_files(tmp_path / "stopped")
    assert_allclose(fit_weights("stopped"), fit_weights("whole"), atol=1e-9)
    assert files_before < snapshot_data_files(tmp_path / "stopped")


def test_driver_collects_only_single_rows_of_scalars(spark, monkeypatch):
    # Synthetic notes in which each of 300 words predicts the label.
    notes = create_local_dataframe(
        spark, [(i, i % 2, f"common word{i % 300}") for i in range(3000)], NOTES_SCHEMA
    )
    collected, collect = [], type(notes).collect
    with monkeypatch.context() as patch:
        patch.setattr(
            type(notes),
            "collect",
            lambda df: collected.append(collect(df)) or collected[-1],
        )
        for name in ("toArrow", "toPandas", "toLocalIterator"):
            patch.setattr(type(notes), name, pytest.fail)
        patch.setattr(type(spark.sparkContext), "broadcast", pytest.fail)
        model = fit_text_model(notes, "id", "note", "label", [])
    assert model.where("weight != 0 AND term LIKE 'word%'").count() == 300
    assert all(
        len(result) == 1 and all(map(np.isscalar, result[0])) for result in collected
    )


def test_fit_does_not_diverge_on_imbalanced_labels(spark):
    notes = create_local_dataframe(
        spark,
        [(i, int(i < 5), "grave" if i < 6 else "fine") for i in range(5000)],
        NOTES_SCHEMA,
    )
    weights = to_pandas(fit_text_model(notes, "id", "note", "label", []), "term").weight
    # At the optimum, residuals sum to -1 over the six "grave" notes and to 1 over the rest.
    probabilities = brute_force.sigmoid(
        weights[["grave", "fine"]] + weights["(intercept)"]
    )
    assert_allclose(probabilities, [4 / 6, 1 / 4994], rtol=1e-2)


def test_interrupted_fit_resumes_from_checkpoint_with_same_probabilities(
    spark, odd_dir, tmp_path
):
    with stopped_at("training/pass_3"):
        ensemble_risk_model(spark, odd_dir, tmp_path)
    files_before = snapshot_data_files(tmp_path / "text/training")
    with mock.patch.object(sparse_logistic.SparseRegression, "_tiles", pytest.fail):
        resumed = ensemble_risk_model(spark, odd_dir, tmp_path)
    assert {"pass_1", "pass_2"} <= {path.parent.name for path, _ in files_before}
    assert files_before < snapshot_data_files(tmp_path / "text/training")
    assert rows(resumed) == rows(ensemble_risk_model(spark, odd_dir))


def test_sparse_fit_raises_on_non_convergence(spark, odd_dir, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(
        sparse_logistic.ConvergenceError, match="2 iterations"
    ):
        patch.setattr(sparse_logistic, "MAX_ITERATIONS", 2)
        text_model_weights(spark, odd_dir)
    # A negative tolerance makes every gradient fail the optimality check, even when no step can improve the fit.
    monkeypatch.setattr(sparse_logistic, "SLOPE_TOLERANCE", -1)
    with pytest.raises(sparse_logistic.ConvergenceError, match="gains nothing"):
        text_model_weights(spark, odd_dir)


def test_notes_without_informative_terms_score_at_base_rate(spark):
    notes = create_local_dataframe(
        spark, [(1, 1, None), (2, 0, ""), (3, 0, "once"), (4, 0, "x")], NOTES_SCHEMA
    )
    model = TextModel.from_table(fit_text_model(notes, "id", "note", "label", []))
    assert_allclose(to_pandas(model.score(notes, "note")).probability, [0.25] * 4)
