"""Tests that streaming and incremental delivery jobs match batch results, including after a mid-run restart."""

import shutil
from datetime import datetime
from functools import partial
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_same_rows, query, rows, run_sql, stopped_at, to_pandas
from wardlens.models.lstm import Network, networks_to_table
from wardlens.models.lstm_cell import initialize_weights
from wardlens.operators import series as series_operators
from wardlens.plans.hypertension.features import read_labels, vital_feature_matrix
from wardlens.plans.mortality.tabular import stay_model_table, stay_risk_scores
from wardlens.plans.mortality.text import note_model_table
from wardlens.plans.review.reports import stay_with_summary
from wardlens.sources.incremental import HistoryTable
from wardlens.sources.results import ResultStore
from wardlens.sources.tables import read_stop_words
from wardlens.streaming import deliveries, notes, readings
from wardlens.streaming.batches import read_stream
from wardlens.streaming.tables import read_latest_snapshot


def split_into_thirds(data_dir, table_name):
    source = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return [
        source.take(indices) for indices in np.array_split(np.arange(len(source)), 3)
    ]


@pytest.fixture
def stream(spark, odd_dir, tmp_path):
    """Return a factory that streams an edge-case table as three micro-batches plus an empty one."""

    def create_stream(table_name):
        (tmp_path / table_name).mkdir()
        parts = split_into_thirds(odd_dir, table_name)
        for i, part in enumerate([*parts, parts[0].slice(0, 0)]):
            pq.write_table(part, tmp_path / table_name / f"{i}.parquet")
        return read_stream(
            spark, str(tmp_path / table_name), table_name, files_per_batch=1
        )

    return create_stream


@pytest.fixture
def delivered(spark, odd_dir, tmp_path):
    """Return a factory that splits an edge-case table into three delivery directories."""

    def create_deliveries(table_name):
        for i, part in enumerate(split_into_thirds(odd_dir, table_name)):
            (tmp_path / f"landing/day-{i}").mkdir(parents=True)
            pq.write_table(part, tmp_path / f"landing/day-{i}/{table_name}.parquet")
        return deliveries.list_deliveries(spark, str(tmp_path / "landing"))

    return create_deliveries


@pytest.fixture(params=["before", "after"])
def restarted(request, tmp_path):
    """Return a runner that interrupts a job just before or after a table write in its second batch, then reruns it."""

    def run_with_restart(job, *args, table=r"[-=]1$"):
        with stopped_at(table, after=request.param == "after"):
            job(*args, tmp_path / "output")
        return job(*args, tmp_path / "output")

    return run_with_restart


def test_measurement_ranges(odd_dir, stream, restarted):
    expected = """
        SELECT subject_id, itemid, count(v) AS n_values, min(v) AS min_value, max(v) AS max_value,
               max(charttime) AS last_charttime
        FROM (SELECT *, if(isfinite(valuenum), valuenum, NULL) AS v FROM chartevents)
        WHERE itemid IS NOT NULL GROUP BY ALL"""
    assert_same_rows(
        restarted(readings.track_measurement_ranges, stream("chartevents")),
        run_sql(odd_dir, expected),
    )


def test_vital_features(spark, odd_dir, stream, restarted):
    actual = restarted(
        readings.track_vital_features,
        stream("hypertension_charts"),
        read_labels(spark, odd_dir),
    )
    assert_same_rows(actual, vital_feature_matrix(spark, odd_dir))


def test_hourly_vitals(spark, odd_dir, stream, restarted, tmp_path):
    valid_sql = """FROM chartevents WHERE itemid > 220000 AND charttime IS NOT NULL AND isfinite(valuenum)
                AND coalesce(storetime > charttime + INTERVAL 24 HOURS, false) = {late}"""
    hourly_sql = f"""SELECT subject_id, itemid, date_trunc('hour', charttime) AS hour_start, count(*) AS n_values,
                        min(valuenum) AS min_value, max(valuenum) AS max_value, avg(valuenum) AS mean_value
                 {valid_sql.format(late=False)} GROUP BY ALL"""
    assert_same_rows(
        restarted(readings.track_hourly_vitals, stream("chartevents")),
        run_sql(odd_dir, hourly_sql),
    )
    late_df = spark.read.parquet(f"{tmp_path}/output/late").drop("batch")
    assert_same_rows(late_df, run_sql(odd_dir, valid_sql.format(late=True)))


def test_late_readings_are_scored_in_event_time_order(
    spark, odd_dir, stream, restarted
):
    network = Network(initialize_weights(1), 65.0, 5.0)
    build_model = partial(
        networks_to_table, spark, {"heartrate": network, "spo2": network}, "vital"
    )
    actual = restarted(
        readings.track_sequence_scores,
        stream("hypertension_charts"),
        build_model,
        table="scores/.*-1$",
    )
    series = brute_force.load_vital_series(odd_dir).readings[["heartrate", "spo2"]]
    assert_same_rows(
        actual,
        [
            (*key, len(v), brute_force.lstm_probability(network, v))
            for key, v in series.items()
        ],
    )


def test_in_order_readings_resume_from_state_without_replaying_history(
    spark, make_input, tmp_path, monkeypatch
):
    monkeypatch.setattr(series_operators, "SEGMENT_READINGS", 3)
    network = Network(initialize_weights(1), 65.0, 5.0)
    replayed = []
    matching = HistoryTable.matching
    monkeypatch.setattr(
        HistoryTable,
        "matching",
        lambda *a, **kw: replayed.append(matching(*a, **kw)) or replayed[-1],
    )
    (tmp_path / "landing").mkdir()
    stream_df = read_stream(spark, str(tmp_path / "landing"), "hypertension_charts")
    seen_values = []
    for batch_id, hours in enumerate([[5], [5, 6, 7, 8], [1]]):
        input_dir = make_input(
            hypertension_charts=[
                (1, 220045, datetime(2205, 1, 1, h), 60.0 + h) for h in hours
            ]
        )
        shutil.copy(
            f"{input_dir}/hypertension_charts.parquet",
            tmp_path / f"landing/{batch_id}.parquet",
        )
        build_model = partial(networks_to_table, spark, {"heartrate": network}, "vital")
        actual = readings.track_sequence_scores(
            stream_df, build_model, tmp_path / "output"
        )
        seen_values = sorted([*seen_values, *(60.0 + hour for hour in hours)])
        expected_row = (
            "heartrate",
            1,
            len(seen_values),
            brute_force.lstm_probability(network, seen_values),
        )
        assert_same_rows(actual, [expected_row] if batch_id else [])
    assert [len(history.inputFiles()) for history in replayed] == [0, 0, 2]


def test_stays_join_summaries_regardless_of_arrival_order(
    spark, odd_dir, stream, restarted
):
    actual = restarted(
        notes.track_stay_summaries,
        stream("icustays"),
        stream("noteevents"),
        table="pairs/batch=1",
    )
    assert_same_rows(actual, stay_with_summary(spark, odd_dir))


def test_rejects_history_without_lookup_keys(spark, stream, tmp_path):
    ResultStore.open(spark, tmp_path / "output", job="stay summaries")
    with pytest.raises(ValueError, match="use a new folder"):
        notes.track_stay_summaries(
            stream("icustays"), stream("noteevents"), tmp_path / "output"
        )


def test_vocabulary(spark, odd_dir, stream, restarted):
    stop_words = read_stop_words(spark, odd_dir)
    actual = restarted(notes.track_vocabulary, stream("noteevents"), stop_words)
    texts = rows(run_sql(odd_dir, "SELECT charttime, text FROM noteevents"))
    tokenized = [
        (time, brute_force.tokenize_for_topics(text, set(stop_words)))
        for time, text in texts
    ]
    expected = [
        (
            term,
            sum(term in tokens for _, tokens in tokenized),
            sum(tokens.count(term) for _, tokens in tokenized),
            min(
                (time for time, tokens in tokenized if time and term in tokens),
                default=None,
            ),
        )
        for term in {term for _, tokens in tokenized for term in tokens}
    ]
    assert_same_rows(actual, expected)


def test_note_scores(spark, odd_dir, stream, restarted):
    fit = mock.Mock(wraps=partial(note_model_table, spark, odd_dir))
    actual = to_pandas(
        restarted(notes.score_arriving_notes, stream("noteevents"), fit), "row_id"
    )
    assert fit.call_count == 1
    texts = query(odd_dir, "SELECT text FROM noteevents ORDER BY row_id").text
    assert_allclose(
        actual.probability, brute_force.NoteModel(odd_dir).probability(texts), rtol=1e-3
    )


def test_topic_model_includes_every_note_and_term(spark, odd_dir, stream, restarted):
    stream_df = stream("noteevents")
    stop_words = read_stop_words(spark, odd_dir)
    model = restarted(
        notes.update_topic_model, stream_df, stop_words, table="01/topics"
    )
    assert rows(model.weights()) == rows(
        notes.update_topic_model(stream_df, stop_words).weights()
    )
    texts = query(odd_dir, "FROM noteevents").text
    assert (model.topics.n_documents, model.topics.updates) == (len(texts), 3)
    weights = to_pandas(model.weights())
    assert set(weights.term) == {
        term
        for text in texts
        for term in brute_force.tokenize_for_topics(text, set(stop_words))
    }
    assert_allclose(weights.groupby("topic").weight.sum(), 1, atol=1e-6)


def test_rerun_processes_only_new_files(spark, make_input, tmp_path):
    (tmp_path / "landing").mkdir()
    stream_df = read_stream(spark, str(tmp_path / "landing"), "noteevents")
    assert notes.track_vocabulary(stream_df, (), tmp_path / "words").isEmpty()
    for i, text in enumerate(["old old", "old new"]):
        input_dir = make_input(
            noteevents=[{"row_id": i, "subject_id": 1, "text": text}]
        )
        pq.write_table(
            pq.read_table(f"{input_dir}/noteevents.parquet"),
            tmp_path / f"landing/{i}.parquet",
        )
        vocabulary = notes.track_vocabulary(stream_df, (), tmp_path / "words")
        model = notes.update_topic_model(
            stream_df, (), tmp_path / "topics", num_topics=2
        )
        assert model.topics.n_terms == model.terms.count() == i + 1
    assert rows(vocabulary) == [("new", 1, 1, None), ("old", 2, 3, None)]
    with pytest.raises(ValueError, match="use a new folder"):
        notes.update_topic_model(stream_df, ["old"], tmp_path / "topics", num_topics=2)


def test_keeps_latest_correction_regardless_of_delivery_order(
    spark, odd_dir, delivered, restarted, tmp_path
):
    first, second, third = delivered("chartevents")
    actual = restarted(
        deliveries.merge_chart_corrections,
        spark,
        [third, second, third, first],
        table=r"readings/.*-1$",
    )
    latest_sql = """
        SELECT * REPLACE (if(isfinite(valuenum), valuenum, NULL) AS valuenum) FROM chartevents
        WHERE itemid IS NOT NULL AND charttime IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY subject_id, itemid, charttime ORDER BY storetime DESC NULLS LAST, row_id DESC)"""
    assert_same_rows(actual, run_sql(odd_dir, latest_sql))
    assert_same_rows(
        read_latest_snapshot(spark, tmp_path / "output", "readings"), actual
    )
    quarantined = spark.read.parquet(f"{tmp_path}/output/quarantine").drop("delivery")
    assert_same_rows(
        quarantined,
        run_sql(odd_dir, "FROM chartevents WHERE itemid IS NULL OR charttime IS NULL"),
    )


def test_merged_scaler_stats_match_full_recompute(
    spark, odd_dir, delivered, restarted, tmp_path
):
    delivery_dirs = delivered("hypertension_charts")
    labels = read_labels(spark, odd_dir)
    expected = run_sql(
        odd_dir,
        """SELECT itemid, count(*) AS n_values, min(valuenum) AS min_value, max(valuenum) AS max_value,
                  avg(valuenum) AS mean_value, stddev_samp(valuenum) AS std_value
           FROM hypertension_charts JOIN hypertension_patients USING (hadm_id)
           WHERE train = 1 AND itemid IS NOT NULL AND isfinite(valuenum) GROUP BY itemid""",
    )
    assert_same_rows(
        restarted(deliveries.merge_scaler_stats, labels, delivery_dirs * 2), expected
    )
    # Applied deliveries are tracked by name and never reread, so their paths no longer need to exist.
    archived_dirs = [path.replace("landing", "nowhere") for path in delivery_dirs]
    assert_same_rows(
        deliveries.merge_scaler_stats(labels, archived_dirs, tmp_path / "output"),
        expected,
    )


def test_stay_scores_are_replaced_by_later_deliveries(
    spark, odd_dir, make_input, delivered, restarted
):
    null_stay_dir = make_input(adult_icu=[{"icustay_id": 0}])
    fit = mock.Mock(wraps=partial(stay_model_table, spark, odd_dir))
    actual = restarted(
        deliveries.upsert_risk_scores,
        spark,
        fit,
        [*delivered("adult_icu"), null_stay_dir],
    )
    assert fit.call_count == 1
    is_updated = F.col("icustay_id") == 0
    assert_same_rows(
        actual.where(~is_updated),
        stay_risk_scores(spark, odd_dir).where(~is_updated).drop("predicted"),
    )
    assert rows(actual.where(is_updated)) == [(0, 57, None)]
