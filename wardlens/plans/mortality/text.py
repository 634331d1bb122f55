"""The note model: L1-regularised logistic regression of mortality on each note's TF-IDF vector."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.numeric import threshold_label
from wardlens.functions.splits import is_binary, is_test, is_train
from wardlens.models.text_model import TextModel, fit_text_model
from wardlens.operators.ranking import rank_coefficients
from wardlens.plans.evaluation import row_counts, store_evaluation
from wardlens.plans.mortality.cohort import LABEL
from wardlens.sources.results import ResultStore, work_table
from wardlens.sources.tables import read_stop_words, read_table

STRENGTH = 1.0


def read_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the study's ``adult_notes`` table."""
    return read_table(spark, data_dir, "adult_notes", costly_rows=True)


def load_or_fit_note_model(
    notes: DataFrame, stop_words: Sequence[str], results: ResultStore
) -> TextModel:
    """Load the model from ``results``. If it is missing, fit it, resuming from its ``training`` folder."""
    return TextModel.from_table(
        results.table(
            "model",
            lambda: _fit_note_model(notes, stop_words, results.folder("training")),
        )
    )


def report_note_model(
    notes: DataFrame, model: TextModel, results: ResultStore
) -> DataFrame:
    """Save the test ``predictions``, ``roc``, ``metrics``, ``ranking`` and ``row_counts``; return the predictions."""
    test_df = notes.where(is_test() & is_binary(LABEL) & F.lit(model.is_fitted)).drop(
        "train"
    )
    predictions = results.table("predictions", lambda: _predict(test_df, model))
    store_evaluation(
        results,
        predictions.withColumn("model", F.lit("text")),
        "model",
        ["text"],
        LABEL,
        ranking=lambda: rank_coefficients(model.vocabulary.table, "term"),
        row_counts=lambda: row_counts(notes, is_binary(LABEL)),
    )
    return predictions


def note_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the note model and return its vocabulary, weights and stop words as a table for ``TextModel.from_table``."""
    return _fit_note_model(
        read_notes(spark, data_dir), read_stop_words(spark, data_dir)
    )


def text_risk_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the note model, save it with its evaluation, and return each labelled test note's mortality risk."""
    notes = read_notes(spark, data_dir)
    stop_words = read_stop_words(spark, data_dir)
    results = ResultStore.open(
        spark, output_dir, job="mortality", input=data_dir
    ).folder("text")
    return report_note_model(
        notes, load_or_fit_note_model(notes, stop_words, results), results
    )


def text_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the note model's intercept and the weight of every training term. Most weights are exactly 0."""
    return (
        note_model_table(spark, data_dir)
        .where(F.col("weight").isNotNull())
        .select("term", "doc_freq", "weight")
    )


def selected_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms with a non-zero weight in the note model after L1 regularisation."""
    return text_model_weights(spark, data_dir).where(
        F.col("doc_freq").isNotNull() & (F.col("weight") != 0)
    )


def risk_word_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five terms that most increase, most decrease and least affect predicted mortality risk."""
    return rank_coefficients(
        text_model_weights(spark, data_dir).where(F.col("doc_freq").isNotNull()), "term"
    )


def note_risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the note model's probability and predicted class for every note, including unlabelled ones."""
    notes = read_notes(spark, data_dir).select("note_id", "chartext")
    return _predict(
        notes, TextModel.from_table(work_table(note_model_table(spark, data_dir)))
    )


def _fit_note_model(
    notes: DataFrame, stop_words: Sequence[str], checkpoints: ResultStore | None = None
) -> DataFrame:
    return fit_text_model(
        notes.where(is_train()),
        "note_id",
        "chartext",
        LABEL,
        stop_words,
        STRENGTH,
        checkpoints,
    )


def _predict(notes: DataFrame, model: TextModel) -> DataFrame:
    return model.score(notes, "chartext").withColumn(
        "predicted", threshold_label(F.col("probability"))
    )
