"""Tests for job invariants that must hold on any input, and for the jobs' Spark query plans."""

import re

import pytest

from wardlens.operators import joins, terms
from wardlens.plans.hypertension.features import vital_feature_matrix
from wardlens.plans.hypertension.sequences import stored_networks
from wardlens.plans.jobs import discover_jobs
from wardlens.plans.mortality import study, text
from wardlens.plans.notes import profiles, vectors
from wardlens.plans.review import reports
from wardlens.sources.results import ResultStore

# Expected row counts for reports that emit a row per group even when the input is empty.
FIXED_ROW_COUNTS = {
    "approx_vocabulary_size": 1,
    "auc_bootstrap_interval": 1,
    "bedside_score_auc": 2,
    "cohort_measurement_range": 1,
    "feature_auc_screen": 114,
    "feature_column_stats": 45,
    "feature_correlations": 1596,
    "feature_set_comparison": 5,
    "hypertension_study_run": 9,
    "keyword_related_words": 4,
    "keyword_topic": 4,
    "label_agreement": 3,
    "mortality_study_run": 3,
    "note_model_table": 1,
    "record_tables_load": 11,
    "regularisation_cross_validation": 12,
    "roc_curve": 2,
    "split_shape": 9,
    "stay_model_table": 58,
    "training_statistics": 45,
    "vital_model_summary": 5,
}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_run_by(spark, sample_dir, monkeypatch):
    """Return a function that captures the physical plans of a job's result and its stored or checkpointed tables."""
    captured_dfs, df_class = [], type(spark.range(0))
    store = ResultStore.store
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        ResultStore, "store", lambda *args: captured_dfs.append(args[2]) or store(*args)
    )
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: captured_dfs.append(df) or checkpoint(df)
    )

    def capture_plans(job) -> list:
        captured_dfs.append(job(spark, sample_dir))
        return [
            df.select("*")._jdf.queryExecution().executedPlan() for df in captured_dfs
        ]

    return capture_plans


@pytest.fixture(scope="module")
def on_empty_tables(spark, empty_dir, side_by_side):
    jobs = discover_jobs()
    return side_by_side(
        test_empty_tables_give_empty_results,
        lambda name: jobs[name](spark, empty_dir).collect(),
    )


@pytest.mark.parametrize("name", discover_jobs())
def test_empty_tables_give_empty_results(on_empty_tables, name):
    assert len(on_empty_tables[frozenset([name])].result()) == FIXED_ROW_COUNTS.get(
        name, 0
    )


def test_training_leaves_nothing_cached(spark, odd_dir):
    stored_networks(spark, odd_dir)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_patient_and_item_filters_are_pushed_down(spark, sample_dir, plan_of):
    plan = plan_of(reports.measurement_range(spark, sample_dir, patients=[1, 2]))
    assert re.search(
        r"PushedFilters: .*In\(subject_id, \[1,2\]\).*EqualTo\(itemid,220045\)", plan
    )
    assert "ReadSchema: struct<subject_id:bigint,itemid:int,valuenum:double>" in plan


def test_feature_matrix_uses_two_shuffles_and_no_python_udfs(
    spark, sample_dir, plan_of
):
    plan = plan_of(vital_feature_matrix(spark, sample_dir))
    assert plan.count("hashpartitioning") == 2
    assert "charttime" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (vectors.bag_of_words, 0),
        (vectors.note_top_terms, 1),
        (profiles.approx_frequent_terms, 0),
    ],
)
def test_note_terms_are_shuffled_at_most_once(
    spark, sample_dir, plan_of, job, shuffles
):
    # Ignore shuffles keyed on `lane`, which move only one sketch per task.
    assert (
        len(re.findall(r"hashpartitioning\((?!lane)", plan_of(job(spark, sample_dir))))
        == shuffles
    )


@pytest.mark.parametrize("broadcast_bytes", [terms.MAX_BROADCAST_BYTES, 5000])
@pytest.mark.parametrize(
    "job",
    [
        vectors.decoded_bag_of_words,
        vectors.note_top_terms,
        profiles.approx_frequent_terms,
        text.note_model_table,
    ],
)
def test_notes_are_tokenised_once_regardless_of_vocabulary_size(
    plans_run_by, monkeypatch, job, broadcast_bytes
):
    monkeypatch.setattr(terms, "MAX_BROADCAST_BYTES", broadcast_bytes)
    assert (
        sum(plan.toString().count("regexp_extract_all") for plan in plans_run_by(job))
        == 1
    )


def test_ensemble_joins_do_not_shuffle_text_columns(
    spark, plans_run_by, monkeypatch, request
):
    def get_shuffled_columns(node) -> set[str]:
        children = (
            [node.executedPlan()] if node.nodeName() == "AdaptiveSparkPlan" else []
        )
        children += [node.children().apply(i) for i in range(node.children().size())]
        columns = (
            node.schema().fieldNames()
            if node.simpleString(9).startswith("Exchange hashpartitioning")
            else []
        )
        return set(columns).union(*map(get_shuffled_columns, children))

    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffled_columns = set().union(
        *map(get_shuffled_columns, plans_run_by(study.ensemble_risk_model))
    )
    assert "p_text" in shuffled_columns and not shuffled_columns & {
        "chartext",
        "tokens",
    }
