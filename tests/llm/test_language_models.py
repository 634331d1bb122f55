"""Tests for Kneser-Ney models against a reference, and for the quality and toxicity filters built on them."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.made_up import generate_text, words
from tests.llm.test_tokens import library
from tests.support import assert_same_rows
from wardlens.llm import ngram_scoring, ngrams, storage
from wardlens.llm.ngram_scoring import compute_log_likelihoods
from wardlens.llm.quality import classify_quality, fit_language_model
from wardlens.llm.toxicity import fit_toxicity, score_toxicity
from wardlens.session import create_local_dataframe

TRUSTED_DOCUMENTS = [(seed, generate_text(seed)) for seed in range(5, 120)] + [
    (None, None),
    (5, generate_text(5)),
]
DOCUMENTS_WITH_LANG_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(table, piece_model):
    return fit_language_model(table(TRUSTED_DOCUMENTS), piece_model)


def generate_toxic_text(seed: int) -> str:
    """Generate synthetic text with every 20th word replaced by a placeholder insult."""
    rng = random.Random(-seed)
    return " ".join(
        word if i % 20 else rng.choice(["Dolt", "oaf", "CAD"])
        for i, word in enumerate(words(seed, 60))
    )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_log_likelihoods_match_reference(table, odd_rows, piece_model, order):
    encode = library(piece_model)
    reference_model = plain.KneserNey(
        [encode(text or "") for _, text in TRUSTED_DOCUMENTS], order, 32_000
    )
    tokens = [(doc_id, encode(text or "")) for doc_id, text in odd_rows]
    actual = compute_log_likelihoods(
        table(odd_rows),
        fit_language_model(table(TRUSTED_DOCUMENTS), piece_model, order),
    )
    assert_same_rows(
        actual.drop("text_hash"),
        [(i, len(t) + 1, reference_model.log_likelihood(t)) for i, t in tokens],
        1e-6,
    )


@pytest.mark.parametrize("n_hot", [0, 300])
def test_size_limits_do_not_affect_log_likelihoods(
    table, odd_rows, piece_model, model, monkeypatch, n_hot
):
    expected = compute_log_likelihoods(table(odd_rows), model).toArrow()
    monkeypatch.setattr(ngram_scoring, "MAX_HOT_NGRAMS", n_hot)
    monkeypatch.setattr(ngram_scoring, "FETCHED_AT_ONCE", 100)
    monkeypatch.setattr(ngram_scoring, "MAX_BITMAP_BITS", 64)
    monkeypatch.setattr(ngrams, "COMBINED_AT_ONCE", 100)
    monkeypatch.setattr(storage, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(
        compute_log_likelihoods(
            table(odd_rows), fit_language_model(table(TRUSTED_DOCUMENTS), piece_model)
        ),
        expected,
        0,
    )


def test_perplexity_threshold_is_a_per_language_quantile(table, odd_rows, model):
    documents = [(200 + i, generate_text(200 + i), "good") for i in range(20)] + [
        (*row, None) for row in odd_rows
    ]
    documents += [(300 + i, "zqx " * (1 + i // 8), "junk") for i in range(10)]
    actual = classify_quality(
        table(documents, DOCUMENTS_WITH_LANG_SCHEMA), model, 0.7
    ).collect()
    perplexities_by_lang = defaultdict(list)
    for row in actual:
        perplexities_by_lang[row.lang].append(row.perplexity)
    thresholds = {
        lang: sorted(values)[math.ceil(7 * len(values) / 10) - 1]
        for lang, values in perplexities_by_lang.items()
    }
    assert (
        len(actual) == len(documents)
        and thresholds["good"] < 20 < 1000 < thresholds["junk"]
    )
    assert all(
        row.threshold == thresholds[row.lang]
        and row.kept == (row.perplexity <= row.threshold)
        for row in actual
    )
    assert sum(row.kept for row in actual if row.lang == "good") == 14


def test_handles_empty_inputs_and_rejects_unsupported_ngram_order(
    table, piece_model, model
):
    empty_model = fit_language_model(table([]), piece_model)
    scored = classify_quality(
        table([(1, "any text", "en")], DOCUMENTS_WITH_LANG_SCHEMA), empty_model
    ).first()
    assert scored.kept and scored.perplexity == pytest.approx(32_001)
    assert (
        classify_quality(table([], DOCUMENTS_WITH_LANG_SCHEMA), model).collect() == []
    )
    with pytest.raises(ValueError, match="order"):
        fit_language_model(table([]), piece_model, order=5)


def test_toxicity_training_tolerates_duplicates_and_invalid_labels(
    spark, table, odd_rows, word_tokenizer
):
    train_docs = [
        (i, generate_text(i) if i % 5 else generate_toxic_text(i))
        for i in range(1000, 1400)
    ]
    near_duplicates = [
        (i, f"{generate_toxic_text(0)} {generate_text(1)} {i}")
        for i in range(0, 1000, 5)
    ]
    labels = [(i, int(i % 5 == 0)) for i, _ in train_docs + near_duplicates] + [
        (None, 1),
        (1001, None),
        (1002, 7),
        (1000, 0),
    ]
    toxicity_model = fit_toxicity(
        table(train_docs + near_duplicates),
        create_local_dataframe(spark, labels, LABELS_SCHEMA),
        word_tokenizer,
    )

    test_docs = [
        (i, generate_text(i) if i % 5 else generate_toxic_text(i))
        for i in range(2000, 2100)
    ] + [(2101, generate_text(1))]
    scored = score_toxicity(table(test_docs + odd_rows), toxicity_model)
    actual = scored.select(
        "doc_id", F.col("score") >= 0.7, F.col("score").between(0, 1)
    )
    assert_same_rows(
        actual,
        [(i, i % 5 == 0, True) for i, _ in test_docs]
        + [(i, False, True) for i, _ in odd_rows],
    )
    assert score_toxicity(table([]), toxicity_model).collect() == []


def test_toxicity_matches_reference_and_rare_toxic_word_raises_score(
    spark, table, odd_rows, word_tokenizer
):
    # "zounds" is a placeholder insult found in only two toxic documents; "gadzooks" is in two non-toxic ones.
    toxic = [generate_toxic_text(i) for i in range(12)] + [
        generate_toxic_text(0),
        f"{generate_text(20)} zounds",
        f"{generate_text(21)} zounds",
    ]
    non_toxic = [generate_text(i) for i in range(30, 130)] + [
        f"{generate_text(22)} gadzooks",
        f"{generate_text(23)} gadzooks",
        "",
    ]
    labels = create_local_dataframe(
        spark,
        [(i, int(i < len(toxic))) for i in range(len(toxic + non_toxic))],
        LABELS_SCHEMA,
    )
    toxicity_model = fit_toxicity(
        table(enumerate(toxic + non_toxic)),
        labels,
        word_tokenizer,
        copy_similarity=None,
    )

    encode = library(word_tokenizer)
    reference_models = plain.fit_class_models(
        list(map(encode, toxic)), list(map(encode, non_toxic)), 49_408
    )
    avg_distinct_ngrams = sum(
        len(set(reference_models[0].grams(encode(text)))) for text in toxic + non_toxic
    ) / len(toxic + non_toxic)
    suffixed_docs = [
        (500 + i, f"{generate_text(500)} {word}")
        for i, word in enumerate(["zounds", "gadzooks", "unseen"])
    ]
    expected = []
    for doc_id, text in [
        *odd_rows[:-1],
        (400, generate_toxic_text(400)),
        *suffixed_docs,
    ]:
        ids = encode(text or "")
        log_ratio = (
            reference_models[0].log_likelihood(ids)
            - reference_models[1].log_likelihood(ids)
        ) / (len(ids) + 1)
        expected.append(
            (
                doc_id,
                log_ratio,
                1
                / (
                    1
                    + (len(non_toxic) + 1)
                    / (len(toxic) + 1)
                    * math.exp(-avg_distinct_ngrams * log_ratio)
                ),
            )
        )
    scored = score_toxicity(
        table([*odd_rows[:-1], (400, generate_toxic_text(400)), *suffixed_docs]),
        toxicity_model,
    ).toArrow()
    assert_same_rows(scored.select(["doc_id", "log_ratio", "score"]), expected, 2e-5)
    scores = dict(zip(scored["doc_id"].to_pylist(), scored["score"].to_pylist()))
    assert scores[500] > 1.03 * max(scores[501], scores[502])


def test_toxicity_training_deduplicates_but_keeps_partially_overlapping_documents(
    spark, table, word_tokenizer
):
    # All texts are synthetic. The toxic ones share a passage, giving a similarity of about 0.5.
    toxic = [
        f"{generate_text(0, 120)} {generate_toxic_text(i)}" for i in range(1, 41)
    ] * 2
    non_toxic = [f"{generate_text(50, 120)} {i}" for i in range(20)]
    labels = [(i, int(i < len(toxic))) for i in range(len(toxic + non_toxic))]
    toxicity_model = fit_toxicity(
        table(enumerate(toxic + non_toxic)),
        create_local_dataframe(spark, labels, LABELS_SCHEMA),
        word_tokenizer,
    )
    assert math.exp(toxicity_model.prior_log_odds) == pytest.approx((40 + 1) / (1 + 1))


@pytest.mark.parametrize(
    "labels, prior", [([], 1 / 2), ([(4, 0), (5, 0)], 1 / 4), ([(4, 1)], 2 / 3)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(
    spark, table, odd_rows, word_tokenizer, labels, prior
):
    toxicity_model = fit_toxicity(
        table(odd_rows),
        create_local_dataframe(spark, labels, LABELS_SCHEMA),
        word_tokenizer,
    )
    assert_same_rows(
        score_toxicity(table(odd_rows), toxicity_model).select("score"),
        [(prior,)] * len(odd_rows),
    )
