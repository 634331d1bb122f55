"""Tests for topic models: recovery of planted topics and consistency of derived tables with the model."""

import shutil
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from tests import brute_force, odd_records
from tests.support import (
    assert_same_rows,
    query,
    rows,
    stopped_at,
    snapshot_data_files,
    to_pandas,
    traced_memory,
)
from wardlens.functions.arrays import from_matrix
from wardlens.functions.text import topic_tokens
from wardlens.models import topic_training
from wardlens.models import topics as topic_models
from wardlens.models.topic_inference import BagsOfWords, digamma, infer_document_topics
from wardlens.models.topic_lane import TopicWorker
from wardlens.models.topic_training import Corpus, TrainingRound, wave_starts
from wardlens.models.topics import TopicModel, TopicParams
from wardlens.operators.ranking import top_terms
from wardlens.operators.terms import explode_terms
from wardlens.plans.notes.cleaning import read_documents
from wardlens.plans.topics import mixtures, study
from wardlens.session import create_local_dataframe
from wardlens.sources.incremental import AppendTable
from wardlens.sources.results import ResultStore
from wardlens.streaming.batches import read_stream
from wardlens.streaming.notes import update_topic_model

DOCUMENTS_SCHEMA = "id long, tokens array<string>"


def load_note_tokens(data_dir):
    stop_words = brute_force.stop_words(data_dir)
    notes = query(data_dir, "FROM adult_notes ORDER BY note_id").set_index("note_id")
    return notes.chartext.map(
        lambda text: brute_force.tokenize_for_topics(text, stop_words)
    )


@pytest.fixture(scope="module")
def planted(spark):
    """Build a corpus where each document samples one of three disjoint vocabularies, prefixed a, b or c."""
    rng = np.random.default_rng(0)
    documents = [
        (i, [f"{'abc'[i % 3]}{word}" for word in rng.integers(0, 12, 30)])
        for i in range(300)
    ]
    return Corpus.of(
        create_local_dataframe(spark, [*documents, (-1, [])], DOCUMENTS_SCHEMA),
        "id",
        seed=100,
    )


def test_digamma():
    expected = {0.01: -100.5608855, 0.5: -1.9635100, 1.0: -0.5772157, 100.0: 4.6001619}
    assert_allclose(
        digamma(np.array(list(expected))), list(expected.values()), atol=1e-6
    )


def test_inference_converges_to_fixed_point():
    rng = np.random.default_rng(0)
    weights = rng.uniform(0.9, 1.1, (40, 5))
    counts = rng.integers(1, 9, 40)
    prior = np.full(5, 0.2)
    (gamma,) = infer_document_topics(
        BagsOfWords(np.arange(40), counts, np.array([0, 40])), weights, prior, 1e-9
    )
    exp_digamma = np.exp(digamma(gamma))
    assert_allclose(
        gamma,
        prior + exp_digamma * (counts / (weights @ exp_digamma) @ weights),
        atol=1e-5,
    )


@pytest.mark.parametrize("n_chunks", [1, 11, 500, 500_000])
def test_schedule_has_one_update_per_chunk_and_logarithmic_round_count(n_chunks):
    round_sizes = np.diff([*wave_starts(n_chunks), n_chunks]).tolist()
    n_sequential_updates = 0
    n_updates = 0
    for size in round_sizes:
        plan = TrainingRound.plan(
            n_sequential_updates, size, 2000 * size, 160_000 * size, 2000 * n_chunks
        )
        n_sequential_updates = n_sequential_updates + len(plan.rates)
        n_updates = n_updates + plan.n_lanes * len(plan.rates)
    assert n_chunks <= n_updates <= 1.1 * n_chunks and len(
        round_sizes
    ) <= 2 + 2 * np.log2(n_chunks)


@pytest.mark.parametrize("lane_tokens", [100, 2500])
def test_worker_token_limit_does_not_change_topics(planted, monkeypatch, lane_tokens):
    initial_model = planted.fit([3], passes=3)
    monkeypatch.setattr(topic_training, "DOCUMENTS_PER_UPDATE", 34)
    new_corpus = Corpus.of(
        planted.documents.select("id", "tokens"), "id", seed=100, n_earlier=1000
    )
    baseline = new_corpus.teach(initial_model)
    monkeypatch.setattr(topic_training, "LANE_TOKENS", lane_tokens)
    segmented = new_corpus.teach(initial_model)
    assert (
        segmented.topics.updates
        == baseline.topics.updates
        == initial_model.topics.updates + 3
    )
    assert_allclose(segmented.topics.totals, baseline.topics.totals, rtol=1e-6)
    assert_same_rows(segmented.weights(), baseline.weights(), 1e-7)
    assert segmented.terms.count() == 36


def test_segment_writes_only_its_terms_and_forwards_them_to_next_use(
    spark, planted, monkeypatch
):
    initial_model = planted.fit([2, 3], passes=4)
    rng = np.random.default_rng(1)
    monkeypatch.setattr(topic_training, "DOCUMENTS_PER_UPDATE", 2)
    documents = [
        (i, ["a1", *(f"rare{word}" for word in rng.integers(0, 60, 6))])
        for i in range(30)
    ]
    new_corpus = Corpus.of(
        create_local_dataframe(spark, [*documents, (-1, [])], DOCUMENTS_SCHEMA),
        "id",
        seed=100,
        n_earlier=1000,
    )
    baseline = new_corpus.teach(initial_model)
    written = []
    original_append = AppendTable.append

    def append_spy(table: AppendTable, segment: int, state_df):
        segment_df = (
            ResultStore(spark, f"{table.folder.path}/..")
            .read("documents")
            .where(f"leg = {segment}")
        )
        written.append(
            to_pandas(original_append(table, segment, state_df).dropna(subset="term"))
        )
        assert sorted(zip(written[-1].lane, written[-1].term)) == rows(
            explode_terms(segment_df, "tokens", "lane").distinct()
        )

    monkeypatch.setattr(topic_training, "LANE_TOKENS", 1)
    monkeypatch.setattr(AppendTable, "append", append_spy)
    assert_same_rows(
        new_corpus.teach(initial_model).weights(), baseline.weights(), 1e-7
    )
    assert len(written) == 4 and written[0].next_leg.isin([2, 3]).any()


def test_worker_with_170_topics_allocates_one_matrix_and_updates_only_observed_terms():
    n_terms, rng = 100_000, np.random.default_rng(0)
    params = TopicParams(
        (20, 50, 100),
        np.full(170, 1e5),
        np.full(170, 0.02),
        seed=0,
        n_terms=n_terms,
        updates=9,
    )
    terms = pa.array(sorted(f"term{i}" for i in range(n_terms)))
    initial_weights = from_matrix(rng.random((n_terms, 170), np.float32))
    chunks = rng.integers(0, n_terms, (5, 40, 50))
    with traced_memory() as peak:
        worker = TopicWorker(params, [0.3] * 5, 10.0, terms, initial_weights)
        for step, chunk in enumerate(chunks):
            worker.update(
                step,
                pa.chunked_array(
                    [[terms.take(term_ids).to_pylist() for term_ids in chunk]]
                ),
            )
        assert peak() < 1.15 * n_terms * 170 * 4
    assert set(np.flatnonzero(worker.learned.any(axis=1))) == set(chunks.ravel())
    # Each of the three models assigns all 2,000 tokens of a chunk, and each later update scales those counts by 0.7.
    assert worker.learned.sum(dtype=float) == pytest.approx(
        3 * 2000 * 10 * (1 - 0.7**5), rel=1e-5
    )


def test_interrupted_fit_resumes_from_checkpoint_with_same_results(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(topic_training, "DOCUMENTS_PER_UPDATE", 50)
    with stopped_at("training/update_3"):
        study.keyword_related_words(spark, odd_dir, tmp_path, topic_counts=[2, 3])
    assert ResultStore(spark, tmp_path / "training").names() == ["update_1", "update_2"]
    with mock.patch.object(
        topic_training, "_run_lanes", wraps=topic_training._run_lanes
    ) as round_spy:
        resumed = study.keyword_related_words(
            spark, odd_dir, tmp_path, topic_counts=[2, 3]
        )
    assert round_spy.call_count == 2
    assert rows(resumed) == rows(
        study.keyword_related_words(spark, odd_dir, topic_counts=[2, 3])
    )


def test_planted_topics_are_recovered(spark, planted):
    model = planted.fit([6], passes=3)
    doc_mixtures = to_pandas(model.mixtures(planted.documents, "id"), "id").mixture
    assert doc_mixtures[-1] is None
    dominant_topics = doc_mixtures.drop(-1).map(np.argmax)
    topic_prefixes = (
        to_pandas(model.top_terms(5))
        .groupby("topic")
        .term.agg(lambda terms: {term[0] for term in terms})
    )
    assert list(dominant_topics.map(topic_prefixes)) == [
        {"abc"[i % 3]} for i in dominant_topics.index
    ]
    assert model.topics.prior.std() > 0
    assert_same_rows(
        model.top_terms(5),
        top_terms(model.weights().drop("prior"), 5, ["num_topics", "topic"]),
    )


def test_model_is_independent_of_join_strategy_and_jointly_fitted_models(
    planted, monkeypatch
):
    monkeypatch.setattr(topic_training, "DOCUMENTS_PER_UPDATE", 50)
    planted = Corpus.of(
        planted.documents.select("id", "tokens"), "id", seed=100, n_earlier=300
    )
    broadcast_model = planted.fit([4], passes=2)
    expected_mixtures = broadcast_model.mixtures(planted.documents, "id")
    monkeypatch.setattr(topic_models, "MAX_BLOCK_TOKENS", 800)
    monkeypatch.setattr(topic_models, "MAX_BROADCAST_BYTES", 0)
    join_model = planted.fit([2, 4, 5], passes=2).only(4)
    assert_same_rows(join_model.weights(), broadcast_model.weights(), 1e-5)
    assert_same_rows(
        join_model.mixtures(planted.documents, "id"), expected_mixtures, 1e-4
    )


def test_bags_of_words_uses_bounded_memory_per_token():
    documents = [["b", "a", "unknown", "b"] * 40, [], ["unknown"], ["c"] * 39]
    tokens = pa.chunked_array([pa.array(documents * 1000)] * 10)
    with traced_memory() as peak:
        bags = BagsOfWords.of(tokens, pa.array(["a", "b", "c"]))
        assert peak() < 5 * 2_000_000
    assert bags.lengths.tolist() == [2, 0, 0, 1] * 10_000
    assert (
        bags.terms.tolist() == [0, 1, 2] * 10_000
        and bags.counts.tolist() == [40, 80, 39] * 10_000
    )


def test_saved_model_infers_mixtures_for_new_documents(spark, planted, tmp_path):
    store = ResultStore(spark, tmp_path)
    assert TopicModel.load(store) is None
    model = planted.fit([3])
    model.save(store)
    new_df = create_local_dataframe(
        spark,
        [(1, ["a1", "b2", "a1"]), (2, ["new", "a1", "a1", "b2"]), (3, ["new"])],
        DOCUMENTS_SCHEMA,
    )
    (_, first), (_, second), (_, unknown) = actual = rows(
        TopicModel.load(store).mixtures(new_df, "id")
    )
    assert first == second and unknown is None
    assert actual == rows(model.mixtures(new_df, "id"))
    assert rows(model.mixtures(new_df.where("id = 3"), "id")) == [(3, None)]


def test_topic_term_matrix_is_complete_ranked_and_deterministic(
    spark, data_dir, tmp_path
):
    result = mixtures.lda_fit(spark, data_dir, tmp_path)
    matrix = to_pandas(result, "topic", "rank")
    vocabulary = set().union(*load_note_tokens(data_dir))
    for topic in range(20):
        terms = matrix.loc[topic]
        assert set(terms.term) == vocabulary and list(terms.index) == list(
            range(1, len(vocabulary) + 1)
        )
        assert list(zip(-terms.weight, terms.term)) == sorted(
            zip(-terms.weight, terms.term)
        )
        assert (
            terms.weight.sum() == pytest.approx(1, abs=2e-7) and terms.weight.min() > 0
        )
        assert terms.prior.nunique() == 1 and terms.prior.min() > 0
    assert rows(result) == rows(mixtures.lda_fit(spark, data_dir))
    top_terms_df = result.where("rank <= 50").select("topic", "rank", "term", "weight")
    assert_same_rows(
        mixtures.topic_top_terms(spark, data_dir, tmp_path), rows(top_terms_df)
    )
    weights = matrix.reset_index().pivot(index="term", columns="topic", values="weight")
    expected = [
        (
            (word, weights.loc[word].idxmax(), weights.loc[word].max())
            if word in vocabulary
            else (word, None, None)
        )
        for word in study.KEYWORDS
    ]
    assert_same_rows(mixtures.keyword_topic(spark, data_dir, tmp_path), expected)


def test_mixtures_are_determined_by_token_counts(spark, data_dir):
    tokens = load_note_tokens(data_dir)
    actual = to_pandas(mixtures.note_topic_mixtures(spark, data_dir), "note_id")
    assert list(actual.n_tokens) == list(tokens.map(len))
    assert (
        list(actual.mixture.isna())
        == list(actual.top_topic.isna())
        == list(actual.n_tokens == 0)
    )
    actual = actual.dropna()
    assert_allclose(actual.mixture.map(sum), 1)
    assert list(actual.top_topic) == list(actual.mixture.map(np.argmax))
    assert (
        actual.mixture.map(tuple)
        .groupby(tokens.map(lambda t: " ".join(sorted(t))))
        .nunique()
        .max()
        == 1
    )


def test_sweep_matches_reference_coherence_and_selects_best_model(
    spark, odd_dir, tmp_path
):
    documents = list(load_note_tokens(odd_dir).map(set))
    actual = to_pandas(
        study.topic_count_sweep(spark, odd_dir, tmp_path), "num_topics", "topic"
    )
    assert len(actual) == 170 and set(actual.top_terms.map(len)) == {20}
    assert_allclose(
        actual.topic_coherence,
        actual.top_terms.map(
            lambda terms: brute_force.umass_coherence(terms, documents)
        ),
    )
    means = actual.topic_coherence.groupby("num_topics").mean()
    assert_same_rows(spark.read.parquet(f"{tmp_path}/coherence"), list(means.items()))
    assert set(actual[actual.is_best].index.unique("num_topics")) == {means.idxmax()}
    assert_same_rows(
        study.best_topic_count(spark, odd_dir, tmp_path),
        [(means.idxmax(), means.max())],
    )
    assert TopicModel.load(
        ResultStore(spark, tmp_path / "best_model")
    ).topics.sizes == (means.idxmax(),)


def test_interrupted_study_reuses_models_for_any_keywords(spark, odd_dir, tmp_path):
    with stopped_at("coherence"):
        study.keyword_related_words(spark, odd_dir, tmp_path, topic_counts=[2, 3])
    files_before = snapshot_data_files(tmp_path / "models")
    actual = to_pandas(
        study.keyword_related_words(spark, odd_dir, tmp_path, topic_counts=[2, 3]),
        "keyword",
        "rank",
    )
    assert (
        list(actual.loc["vomiting"].index) == [0]
        and actual.loc["vomiting", 0].isna().sum() == 3
    )
    assert (
        list(actual.loc["pulse"].index) == list(range(1, 51))
        and actual.weight["pulse"].is_monotonic_decreasing
    )
    custom_keyword_df = study.keyword_related_words(
        spark, odd_dir, tmp_path, ["Café"], [2, 3]
    )
    assert {row.keyword for row in custom_keyword_df.dropna().collect()} == {"café"}
    assert files_before == snapshot_data_files(tmp_path / "models") != set()


def test_topic_risk_model_matches_reference_without_leakage(
    spark, odd_dir, make_input, tmp_path
):
    result = mixtures.topic_feature_risk_model(spark, odd_dir, tmp_path)
    actual = to_pandas(result, "note_id")
    assert len(actual) == len(
        query(odd_dir, "FROM adult_notes WHERE train IN (0, 1) AND mort_icu IN (0, 1)")
    )
    assert set(actual.mixture.map(sum).round(9)) == {0, 1}
    feature_cols = [f"share_{topic}" for topic in range(20)]
    actual[feature_cols] = np.vstack(actual.mixture)
    reference_model = brute_force.RidgeLogisticRegression(
        actual[actual.train == 1], feature_cols, [], "mort_icu", 1.0
    )
    assert_allclose(actual.probability, reference_model.probability(actual), rtol=1e-6)
    test_split = actual[actual.train == 0]
    metrics = spark.read.parquet(f"{tmp_path}/metrics").first()
    assert metrics.auc == pytest.approx(
        brute_force.auc(test_split.probability, test_split.mort_icu)
    )

    tables = odd_records.tables()
    tables["adult_notes"] = [
        note if note[2] == 1 else (*note[:4], "leaked words")
        for note in tables["adult_notes"]
    ]
    perturbed_result = mixtures.topic_feature_risk_model(spark, make_input(**tables))
    assert_same_rows(perturbed_result.where("train = 1"), result.where("train = 1"))


def test_topic_model_has_lower_perplexity_than_unigram_baseline(
    spark, large_sample_dir, tmp_path
):
    tokens = load_note_tokens(large_sample_dir)
    matrix = to_pandas(
        mixtures.lda_fit(spark, large_sample_dir, tmp_path), "term", "topic"
    ).weight.unstack()
    notes = to_pandas(
        mixtures.note_topic_mixtures(spark, large_sample_dir, tmp_path), "note_id"
    ).dropna()
    weights = matrix.to_numpy()
    term_counts = np.array(list(Counter(tokens.explode().dropna()).values()))
    topic_loglik = sum(
        np.log(weights[matrix.index.get_indexer(tokens[i])] @ m).sum()
        for i, m in notes.mixture.items()
    )
    unigram_loglik = term_counts @ np.log(term_counts / term_counts.sum())
    assert np.exp((unigram_loglik - topic_loglik) / term_counts.sum()) < 0.5
    assert notes.top_topic.nunique() >= 15


def test_parallel_and_streaming_fits_match_sequential_perplexity(
    spark, large_sample_dir, tmp_path
):
    stop_words = brute_force.stop_words(large_sample_dir)
    texts = (
        query(large_sample_dir, "FROM noteevents WHERE row_id % 10 = 0")
        .set_index("row_id")
        .text
    )
    tokens = texts.map(lambda text: brute_force.tokenize_for_topics(text, stop_words))
    documents = read_documents(
        spark, large_sample_dir, topic_tokens, "noteevents"
    ).select("row_id", "tokens")

    def compute_perplexity(model: TopicModel) -> float:
        matrix = to_pandas(model.weights(), "term", "topic").weight.unstack()
        doc_mixtures = to_pandas(
            model.mixtures(documents.where("row_id % 10 = 0"), "row_id"), "row_id"
        ).mixture.dropna()
        likelihoods = [
            matrix.values[matrix.index.get_indexer(tokens[i])] @ mixture
            for i, mixture in doc_mixtures.items()
        ]
        return np.exp(-np.log(np.concatenate(likelihoods)).mean())

    parallel = Corpus.of(documents, "row_id", 100).fit([20])
    with mock.patch.object(
        topic_training, "wave_starts", lambda n_chunks, _: list(range(n_chunks))
    ):
        sequential = Corpus.of(documents, "row_id", 100).fit([20])
    shutil.copy(f"{large_sample_dir}/noteevents.parquet", tmp_path)
    streamed = update_topic_model(
        read_stream(spark, str(tmp_path), "noteevents"), sorted(stop_words)
    )
    assert parallel.topics.n_documents > 16_000 and sequential.topics.updates > 8
    parallel, sequential, streamed = map(
        compute_perplexity, (parallel, sequential, streamed)
    )
    assert parallel < 1.03 * sequential and streamed < 1.01 * parallel


def test_related_words_cooccur_with_their_keyword(spark, large_sample_dir):
    documents = list(load_note_tokens(large_sample_dir).map(set))
    doc_freq = Counter(word for document in documents for word in document)
    related = to_pandas(
        study.keyword_related_words(spark, large_sample_dir), "keyword", "rank"
    )
    for keyword in study.KEYWORDS:
        keyword_docs = [document for document in documents if keyword in document]
        cooccurrences = Counter(word for document in keyword_docs for word in document)
        has_lift = [
            cooccurrences[word] / len(keyword_docs) > doc_freq[word] / len(documents)
            for word in related.word[keyword]
        ]
        assert sum(has_lift) >= 35
