"""Test the mortality models against exact reference solutions computed without Spark."""

import logging
from datetime import datetime
from functools import partial
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from tests import brute_force, odd_records
from tests.support import (
    assert_same_rows,
    query,
    rows,
    stopped_at,
    snapshot_data_files,
    to_pandas,
)
from wardlens.operators.estimates import compare_aucs
from wardlens.plans.bedside.extracts import mortality_cohort_extract
from wardlens.plans.mortality import cohort, explanations, study, tabular, text
from wardlens.session import create_local_dataframe
from wardlens.sources.schemas import STAY_FLAGS, SchemaError
from wardlens.sources.tables import read_table


def test_stay_model_weights_match_reference(spark, data_dir):
    stays = brute_force.load_complete_stays(data_dir)
    actual = to_pandas(tabular.tabular_model_weights(spark, data_dir), "feature")
    assert_allclose(
        actual.weight, brute_force.fit_stay_model(stays).weights.sort_index(), atol=1e-6
    )
    assert_allclose(actual.odds_ratio, np.exp(actual.weight))
    assert actual.weight["adult_icu"] == actual.weight["admtype_newborn"] == 0
    assert set(actual.n_train) == {(stays.train == 1).sum()}


def test_stay_model_scores_and_reports(spark, data_dir, tmp_path):
    stays = brute_force.load_complete_stays(data_dir)
    model = brute_force.fit_stay_model(stays)
    test_stays = stays[stays.train == 0]
    actual = to_pandas(
        tabular.tabular_risk_model(spark, data_dir, tmp_path), "icustay_id"
    )
    assert list(actual.index) == list(test_stays.index)
    assert_allclose(actual.probability, model.probability(test_stays), rtol=1e-5)
    assert list(actual.predicted) == list(actual.probability > 0.5)

    def read_output(name):
        return spark.read.parquet(f"{tmp_path}/tabular/{name}")

    (metrics,) = read_output("metrics").collect()
    assert metrics.auc == pytest.approx(
        brute_force.auc(actual.probability, test_stays.mort_icu)
    )
    assert metrics.accuracy == pytest.approx(
        (actual.predicted == test_stays.mort_icu).mean()
    )
    curve = to_pandas(read_output("roc"), "point")
    assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(metrics.auc)
    n_train = (stays.train == 1).sum()
    n_stays = len(query(data_dir, "FROM adult_icu"))
    assert rows(read_output("row_counts")) == [
        (n_train, len(test_stays), n_stays - n_train - len(test_stays))
    ]
    assert_same_rows(
        read_output("ranking"), tabular.risk_feature_ranking(spark, data_dir)
    )
    top_weights = model.weights.drop("(intercept)").nlargest(5)
    assert list(
        to_pandas(read_output("ranking"), "risk_group", "rank").feature["high_risk"]
    ) == list(top_weights.index)


def test_scores_all_stays_with_complete_features(spark, odd_dir):
    actual = to_pandas(tabular.stay_risk_scores(spark, odd_dir), "icustay_id")
    stays = brute_force.load_complete_stays(odd_dir)
    assert len(actual) == len(query(odd_dir, "FROM adult_icu"))
    assert (
        list(actual.probability.isna())
        == list(actual.predicted.isna())
        == list(actual.n_missing > 0)
    )
    assert_allclose(
        actual.probability[stays.index],
        brute_force.fit_stay_model(stays).probability(stays),
        rtol=1e-5,
    )


def test_accuracy_per_split(spark, odd_dir):
    stays = brute_force.load_complete_stays(odd_dir)
    is_correct = (
        brute_force.fit_stay_model(stays).probability(stays) > 0.5
    ) == stays.mort_icu
    actual = to_pandas(tabular.stay_model_accuracy(spark, odd_dir), "split")
    assert_allclose(
        actual.accuracy[["test", "train"]],
        is_correct.groupby(stays.train).mean()[[0, 1]],
    )


def test_subgroups(spark, data_dir):
    stays = brute_force.load_complete_stays(data_dir)
    test_stays = stays[stays.train == 0].assign(
        p=brute_force.fit_stay_model(stays).probability
    )
    groups = {name: test_stays[test_stays[name] == 1] for name in tabular.SUBGROUPS}
    expected = [
        (
            name,
            len(g),
            int(g.mort_icu.sum()),
            g.p.mean() if len(g) else None,
            brute_force.auc(g.p, g.mort_icu),
        )
        for name, g in groups.items()
    ]
    assert_same_rows(tabular.subgroup_evaluation(spark, data_dir), expected, 1e-6)


def test_calibration(spark, data_dir):
    stays = brute_force.load_complete_stays(data_dir)
    test_stays = (
        stays[stays.train == 0]
        .assign(p=brute_force.fit_stay_model(stays).probability)
        .sort_values("p")
    )
    deciles = test_stays.groupby(1 + 10 * np.arange(len(test_stays)) // len(test_stays))
    expected = [
        (decile, len(g), g.p.mean(), int(g.mort_icu.sum())) for decile, g in deciles
    ]
    assert_same_rows(tabular.risk_calibration(spark, data_dir), expected, 1e-6)


def test_cross_validation(spark, data_dir):
    stays = brute_force.load_complete_stays(data_dir).query("train == 1")
    losses = {}
    for c in tabular.CANDIDATE_STRENGTHS:
        for fold in range(3):
            held_out = stays[stays.index % 3 == fold]
            margin = brute_force.fit_stay_model(stays.drop(held_out.index), c).margin(
                held_out
            )
            losses[c, fold] = (
                len(held_out),
                np.logaddexp(
                    0, np.where(held_out.mort_icu == 1, -margin, margin)
                ).mean(),
            )
    best_c = min(
        tabular.CANDIDATE_STRENGTHS,
        key=lambda c: sum(losses[c, fold][1] for fold in range(3)),
    )
    expected = [(c, fold, *loss, c == best_c) for (c, fold), loss in losses.items()]
    assert_same_rows(
        tabular.regularisation_cross_validation(spark, data_dir), expected, 1e-6
    )


@pytest.mark.parametrize(
    ("weights", "error", "message"),
    [
        ([("age", 1.0), ("shoe_size", 1.0)], SchemaError, "shoe_size"),
        ([("age", 1.0), ("age", 2.0)], ValueError, "exactly once"),
        ([("age", float("nan"))], ValueError, "finite"),
        ([("age", None)], ValueError, "finite"),
    ],
)
def test_rejects_invalid_weights_table(spark, odd_dir, weights, error, message):
    stays = read_table(spark, odd_dir, "adult_icu")
    with pytest.raises(error, match=message):
        tabular.score_stays(
            stays,
            create_local_dataframe(spark, weights, "feature string, weight double"),
        )


def test_extreme_margins_saturate_probabilities(spark):
    stays = create_local_dataframe(
        spark,
        [(1, 1e300), (2, -1e300), (3, 0.0), (4, None)],
        "icustay_id long, age double",
    )
    weights = create_local_dataframe(
        spark, [("age", 1e300)], "feature string, weight double"
    )
    expected = [(1, 0, 1.0, 1), (2, 0, 0.0, 0), (3, 0, 0.5, 0), (4, 1, None, None)]
    assert rows(tabular.score_stays(stays, weights)) == expected


def test_note_model_weights_match_reference(spark, data_dir):
    reference = brute_force.NoteModel(data_dir)
    actual = to_pandas(text.text_model_weights(spark, data_dir), "term")
    intercept = actual.weight["(intercept)"]
    terms = actual.drop("(intercept)")
    assert terms.doc_freq.to_dict() == reference.doc_freq.to_dict()
    assert_allclose(
        [intercept, *terms.weight], [reference.intercept, *reference.weights], atol=2e-3
    )
    gradient = reference.x.T @ (
        brute_force.sigmoid(reference.x @ terms.weight + intercept) - reference.y
    )
    assert not terms.weight[np.abs(gradient) < 0.99].any()
    assert terms.weight.any()


def test_note_model_converges_on_large_sample(spark, large_sample_dir):
    weights = to_pandas(text.text_model_weights(spark, large_sample_dir), "term").weight
    notes = query(large_sample_dir, "FROM adult_notes WHERE train = 1")
    stop_words = brute_force.stop_words(large_sample_dir)
    tokens = (
        notes.chartext.map(
            lambda note: brute_force.extract_risk_terms(note, stop_words)
        )
        .explode()
        .dropna()
    )
    tfidf = (
        tokens.rename_axis("note")
        .reset_index(name="term")
        .value_counts()
        .reset_index(name="x")
    )
    tfidf["x"] *= (
        np.log((1 + len(notes)) / (1 + tfidf.groupby("term").x.transform("size"))) + 1
    )
    tfidf["x"] /= np.sqrt((tfidf.x**2).groupby(tfidf.note).transform("sum"))
    y = notes.mort_icu[notes.mort_icu.isin([0, 1])]
    margin = (
        (tfidf.x * tfidf.term.map(weights))
        .groupby(tfidf.note)
        .sum()
        .reindex(y.index, fill_value=0)
    )
    margin += weights.pop("(intercept)")
    residual = brute_force.sigmoid(margin) - y
    abs_gradient = (tfidf.x * tfidf.note.map(residual)).groupby(tfidf.term).sum().abs()
    assert not weights[abs_gradient < 0.9].any()
    # Scale residuals so no absolute gradient exceeds 1. By duality, they give a lower bound on the minimum loss.
    dual = residual.abs() / max(1, abs_gradient.max())
    lower_bound = -(dual * np.log(dual) + (1 - dual) * np.log(1 - dual)).sum()
    assert (
        np.logaddexp(0, margin) - y * margin
    ).sum() + weights.abs().sum() < 1.001 * lower_bound


def test_note_model_scores_and_reports(spark, data_dir, tmp_path):
    reference = brute_force.NoteModel(data_dir)
    test_notes = reference.notes.query("train == 0 and mort_icu in (0, 1)")
    actual = to_pandas(text.text_risk_model(spark, data_dir, tmp_path), "note_id")
    assert list(actual.index) == list(test_notes.index)
    assert_allclose(
        actual.probability, reference.probability(test_notes.chartext), rtol=1e-3
    )
    assert (
        actual.probability.groupby(test_notes.chartext.fillna("")).nunique().max() == 1
    )
    ranking = to_pandas(
        spark.read.parquet(f"{tmp_path}/text/ranking"), "risk_group", "rank"
    )
    sort_keys = {
        "high_risk": -reference.weights,
        "low_risk": reference.weights,
        "no_effect": reference.weights.abs(),
    }
    for group, key in sort_keys.items():
        assert list(ranking.term[group]) == list(
            key.sort_values(kind="stable").index[:5]
        )
    assert spark.read.parquet(f"{tmp_path}/text/metrics").first().auc == pytest.approx(
        brute_force.auc(actual.probability, test_notes.mort_icu)
    )


def test_note_model_views_match_reference(spark, odd_dir):
    reference = brute_force.NoteModel(odd_dir)
    selected = to_pandas(text.selected_words(spark, odd_dir), "term")
    assert list(selected.index) == list(reference.weights[reference.weights != 0].index)
    ranking = to_pandas(text.risk_word_ranking(spark, odd_dir), "risk_group", "rank")
    assert_allclose(
        ranking.weight["low_risk"], reference.weights.nsmallest(5), atol=2e-3
    )
    labels = to_pandas(text.note_risk_labels(spark, odd_dir), "note_id")
    assert list(labels.predicted) == list(
        reference.probability(reference.notes.chartext) > 0.5
    )


def test_cohort_extract_derives_ages_labels_and_flags(spark, make_input):
    # Synthetic patients: one who died on the last date of a stay, one aged 15 by calendar years, and one aged 16.
    day = partial(datetime, 2205, 1)
    birth_date = partial(datetime, month=12, day=31)
    patients = [
        (1, "F", birth_date(2150), day(3)),
        (2, "M", birth_date(2190)),
        (3, "M", birth_date(2189)),
    ]
    admissions = [
        (10, 1, None, None, "URGENT", "WHITE - OTHER"),
        (11, 1, day(1), None, "urgent", "ASIAN"),
        (20, 2, day(1), None, "ELECTIVE", "BLACK"),
        (30, 3, day(1), None, "EMERGENCY", " HISPANIC"),
    ]
    stays = [
        (1, 1, 11, None, day(1), day(2)),
        (2, 1, 11, None, day(1), day(3, 9)),
        (3, 1, 10, None, day(9), None),
    ]
    stays += [
        (4, 2, 20, None, day(1), day(2)),
        (5, 3, 30, None, day(1), None),
        (6, 3, 99, None, day(1), day(2)),
    ]
    input_dir = make_input(patients=patients, admissions=admissions, icustays=stays)
    actual = to_pandas(mortality_cohort_extract(spark, input_dir), "icustay_id")
    assert actual.age.to_dict() == {1: 55, 2: 55, 3: 55, 5: 16} and list(
        actual.mort_icu.fillna(-1)
    ) == [0, 1, -1, 0]
    assert [
        {flag for flag in STAY_FLAGS if stay[flag]} - {"adult_icu"}
        for _, stay in actual.iterrows()
    ] == [
        {"first_hosp_stay", "first_icu_stay", "eth_asian"},
        {"first_hosp_stay", "eth_asian"},
        {"first_icu_stay", "eth_white", "admtype_urgent"},
        {"first_hosp_stay", "first_icu_stay", "eth_other", "admtype_emergency"},
    ]


def test_ensemble(spark, data_dir, tmp_path):
    stays = brute_force.load_complete_stays(data_dir)
    note_model = brute_force.NoteModel(data_dir)
    test_stays = stays[stays.train == 0].assign(
        p_tabular=brute_force.fit_stay_model(stays).probability
    )
    joined = test_stays.reset_index().merge(
        note_model.notes.reset_index(), "left", "icustay_id"
    )
    joined = joined.sort_values(["icustay_id", "note_id"])
    actual = to_pandas(
        study.ensemble_risk_model(spark, data_dir, tmp_path)
    ).sort_values(["icustay_id", "note_id"])
    assert_array_equal(
        actual[["icustay_id", "note_id", "mort_icu"]],
        joined[["icustay_id", "note_id", "mort_icu_x"]],
    )
    assert_allclose(actual.p_tabular, joined.p_tabular, rtol=1e-5)
    assert_allclose(
        actual.p_text, note_model.probability(joined.chartext.fillna("")), rtol=1e-3
    )
    assert list(actual.probability) == list((actual.p_tabular + actual.p_text) / 2)
    n_mismatches = (
        joined.mort_icu_y.notna() & (joined.mort_icu_x != joined.mort_icu_y)
    ).sum()
    assert rows(spark.read.parquet(f"{tmp_path}/ensemble/label_check")) == [
        (n_mismatches, joined.note_id.isna().sum())
    ]


def test_feature_contributions_sum_to_prediction_margin(spark, data_dir):
    result = explanations.mortality_risk_explanations(spark, data_dir)
    assert (
        result.dtypes == create_local_dataframe(spark, [], explanations.SCHEMA).dtypes
    )
    actual = to_pandas(result, "model", "record_id", "rank")
    stays = brute_force.load_complete_stays(data_dir)
    note_model = brute_force.NoteModel(data_dir)
    ridge = brute_force.fit_stay_model(stays)
    texts = note_model.notes.query("train == 0 and mort_icu in (0, 1)").chartext
    inputs = pd.DataFrame(ridge._matrix(stays)[:, :-1], stays.index, ridge.features)
    vectors = pd.DataFrame(
        note_model.vectors(texts), texts.index, note_model.weights.index
    ).stack()
    centred = (inputs[stays.train == 0] - inputs[stays.train == 1].mean()).stack()
    expected = {
        "tabular": (centred, ridge, stays[stays.train == 0]),
        "text": (vectors[vectors > 0], note_model, texts),
    }
    for name, (values, reference, records) in expected.items():
        baselines = actual.loc[name].xs(0, level="rank")
        contribs = actual.loc[name].drop(0, level="rank")
        assert set(baselines.feature) == {"(baseline)"} and baselines.value.isna().all()
        assert contribs.droplevel("rank").set_index(
            "feature", append=True
        ).value.to_dict() == pytest.approx(dict(values))
        assert_allclose(
            contribs.contribution,
            contribs.value * contribs.feature.map(reference.weights),
            atol=1e-3,
        )
        margins = actual.contribution[name].groupby("record_id").sum()
        assert_allclose(
            brute_force.sigmoid(margins), reference.probability(records), rtol=1e-3
        )
        for _, group in contribs.groupby("record_id"):
            sort_keys = list(zip(-group.contribution.abs(), group.feature))
            assert sort_keys == sorted(sort_keys) and group.index[-1][1] == len(group)


def test_model_comparison_matches_pairwise_auc_reference(spark, data_dir, tmp_path):
    actual = study.mortality_model_comparison(spark, data_dir, tmp_path)
    stays = (
        to_pandas(study.ensemble_risk_model(spark, data_dir, tmp_path))
        .groupby("icustay_id")
        .mean()
    )
    scores = pd.DataFrame(
        {
            "tabular": stays.p_tabular,
            "text": stays.p_text,
            "ensemble": stays.probability,
        }
    ).round(13)
    deaths = scores[stays.mort_icu == 1]
    survivors = scores[stays.mort_icu == 0]
    concordance = {
        name: (np.sign(deaths[[name]].to_numpy() - survivors[name].to_numpy()) + 1) / 2
        for name in scores
    }
    expected = []
    for a, b in study.COMPARISONS:
        diff = concordance[a] - concordance[b]
        std_err = np.sqrt(
            diff.mean(axis=1).var(ddof=1) / len(deaths)
            + diff.mean(axis=0).var(ddof=1) / len(survivors)
        )
        p_value = 2 * NormalDist().cdf(-abs(diff.mean()) / std_err) if std_err else None
        expected.append(
            (
                a,
                b,
                len(deaths),
                len(survivors),
                concordance[a].mean(),
                concordance[b].mean(),
                std_err,
                p_value,
            )
        )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([], (0, 0, None, None, None)),
        ([1, 1], (2, 0, None, None, None)),
        ([0, 1, 1], (2, 1, 1.0, 1.0, None)),
        ([0, 1, 0, 1], (2, 2, 0.75, 0.75, 0.0)),
    ],
)
def test_p_value_is_null_for_too_few_rows_or_equal_rankings(spark, labels, expected):
    scored = create_local_dataframe(
        spark,
        [(i, y, i, 2 * i) for i, y in enumerate(labels)],
        "id int, y int, a double, b double",
    )
    assert rows(compare_aucs(scored, "id", "y", [("a", "b")])) == [
        ("a", "b", *expected, None)
    ]


def test_no_leakage_from_test_split(spark, odd_dir, make_input):
    tables = odd_records.tables()
    tables["adult_icu"] = [
        s if s["train"] == 1 else {**s, "age": 1e6, "mort_icu": 1}
        for s in tables["adult_icu"]
    ]
    tables["adult_notes"] = [
        n if n[2] == 1 else (*n[:3], 1, "leaked words") for n in tables["adult_notes"]
    ]
    modified_dir = make_input(**tables)
    for job in (tabular.stay_model_table, text.text_model_weights):
        assert_same_rows(job(spark, modified_dir), job(spark, odd_dir), 1e-6)


def test_resumed_study_matches_uninterrupted_run(spark, odd_dir, tmp_path):
    with stopped_at("text/model"):
        study.mortality_study_run(spark, odd_dir, tmp_path)
    assert (tmp_path / "tabular/model").exists()
    assert not (tmp_path / "text/model").exists()
    before = snapshot_data_files(tmp_path)
    report = study.mortality_study_run(spark, odd_dir, tmp_path)
    assert before < (after := snapshot_data_files(tmp_path))
    assert_same_rows(report, study.mortality_study_run(spark, odd_dir))
    assert_same_rows(report, study.mortality_study_run(spark, odd_dir, tmp_path))
    assert snapshot_data_files(tmp_path) == after

    n_train = {
        "tabular": (brute_force.load_complete_stays(odd_dir).train == 1).sum(),
        "text": len(brute_force.NoteModel(odd_dir).y),
    }
    expected = []
    for name in ("tabular", "text", "ensemble"):
        predictions = to_pandas(spark.read.parquet(f"{tmp_path}/{name}/predictions"))
        accuracy = (
            ((predictions.probability > 0.5) == predictions.mort_icu).mean()
            if name in n_train
            else None
        )
        auc = brute_force.auc(predictions.probability, predictions.mort_icu)
        expected.append(
            (
                name,
                n_train.get(name),
                len(predictions),
                predictions.mort_icu.sum(),
                auc,
                accuracy,
            )
        )
    assert_same_rows(report, expected)


def test_single_class_labels_produce_no_model(spark, make_input):
    tables = odd_records.tables()
    tables["adult_icu"] = [{**stay, "mort_icu": 0} for stay in tables["adult_icu"]]
    tables["adult_notes"] = [(*note[:3], 1, note[4]) for note in tables["adult_notes"]]
    input_dir = make_input(**tables)
    for job in (
        tabular.tabular_model_weights,
        tabular.risk_feature_ranking,
        tabular.subgroup_evaluation,
        tabular.risk_calibration,
        text.text_model_weights,
        text.risk_word_ranking,
        study.mortality_model_comparison,
        explanations.mortality_risk_explanations,
    ):
        assert job(spark, input_dir).isEmpty()
    folds = to_pandas(tabular.regularisation_cross_validation(spark, input_dir))
    assert (
        len(folds) == 12
        and folds.log_loss.isna().all()
        and folds.n_stays.all()
        and not folds.is_best.any()
    )
    report = to_pandas(study.mortality_study_run(spark, input_dir), "model")
    assert (
        not report.n_test.any()
        and report.auc.isna().all()
        and (report.n_train[["tabular", "text"]] > 0).all()
    )


def test_label_mismatches_are_logged_without_raising(spark, odd_dir, empty_dir, caplog):
    with caplog.at_level(logging.ERROR, "wardlens"):
        cohort.label_agreement(spark, empty_dir)
        assert not caplog.records
        assert cohort.label_agreement(spark, odd_dir).count() == 3
    assert "another label" in caplog.text
