"""Sparse note vectors in long format: term counts for topic models, TF-IDF for risk models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.functions.splits import is_binary, is_train
from wardlens.functions.text import risk_terms, topic_tokens
from wardlens.operators.ranking import top_terms
from wardlens.operators.terms import (
    Vocabulary,
    document_frequencies,
    assign_term_ids,
    term_counts,
    term_frequencies,
    with_idf,
)
from wardlens.plans.notes.cleaning import read_documents
from wardlens.sources.results import ResultStore, work_table


def vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each distinct token with a dense id and its frequencies, saved as the ``vocabulary`` lookup table."""
    return _load_or_build_vocabulary(
        _token_counts(spark, data_dir), data_dir, output_dir
    )


def bag_of_words(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return term counts per note, keyed by the term ids of the saved ``vocabulary``."""
    return _encode_notes(spark, data_dir, output_dir)[0]


def decoded_bag_of_words(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return ``bag_of_words`` with each term id mapped back to its term."""
    encoded, vocab = _encode_notes(spark, data_dir, output_dir)
    return vocab.decode(encoded).select("note_id", "term_id", "term", "term_count")


def tfidf_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the id, document frequency and IDF of each training term and save them as ``vocabulary``."""
    documents = read_documents(spark, data_dir, risk_terms)
    results = ResultStore.open(spark, output_dir, job="tfidf", input=data_dir)
    return results.table(
        "vocabulary", lambda: assign_term_ids(_training_terms(documents))
    )


def tfidf_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform training and test notes into L2-normalised TF-IDF vectors over the training vocabulary."""
    documents = read_documents(spark, data_dir, risk_terms).where(is_binary("train"))
    counts = work_table(term_counts(documents.select("note_id", "train", "tokens")))
    terms = with_idf(
        term_frequencies(counts.where(is_train())), documents.where(is_train()).count()
    )
    return (
        Vocabulary(work_table(terms))
        .tfidf(counts, ["note_id"])
        .select("note_id", "term", "train", "weight")
    )


def note_top_terms(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the top ``n`` terms of each note by TF-IDF weight."""
    return top_terms(tfidf_transform(spark, data_dir), n, ["note_id"]).select(
        "note_id", "rank", "term", "weight"
    )


def training_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    """Build the same vocabulary as ``tfidf_fit`` but without ids, which lookups by term do not need."""
    return Vocabulary(
        work_table(_training_terms(read_documents(spark, data_dir, risk_terms)))
    )


def _training_terms(documents: DataFrame) -> DataFrame:
    train_df = documents.where(is_train())
    return with_idf(document_frequencies(train_df), train_df.count())


def _token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return term_counts(
        read_documents(spark, data_dir, topic_tokens).select("note_id", "tokens")
    )


def _load_or_build_vocabulary(
    counts: DataFrame, data_dir: str, output_dir: str | None
) -> DataFrame:
    results = ResultStore.open(
        counts.sparkSession, output_dir, job="vocabulary", input=data_dir
    )
    return results.table(
        "vocabulary", lambda: assign_term_ids(term_frequencies(counts))
    )


def _encode_notes(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[DataFrame, Vocabulary]:
    counts = work_table(_token_counts(spark, data_dir))
    vocab = Vocabulary(_load_or_build_vocabulary(counts, data_dir, output_dir))
    return (
        vocab.encode(counts, stored=True).select("note_id", "term_id", "term_count"),
        vocab,
    )
