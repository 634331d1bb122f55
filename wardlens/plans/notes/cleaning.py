"""Text cleaning and tokenization for clinical notes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions import text
from wardlens.sources.tables import read_stop_words, read_table

TEXT_COLUMNS = {"adult_notes": "chartext", "noteevents": "text"}
Tokenizer = Callable[[str, Sequence[str]], Column]


def read_documents(
    spark: SparkSession, data_dir: str, tokenizer: Tokenizer, table: str = "adult_notes"
) -> DataFrame:
    """Read a table of notes and replace its text column with ``tokens``."""
    notes = read_table(spark, data_dir, table, costly_rows=True)
    tokens = tokenizer(TEXT_COLUMNS[table], read_stop_words(spark, data_dir))
    return notes.withColumn("tokens", tokens).drop(TEXT_COLUMNS[table])


def lowercase_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each note. Missing text becomes an empty string, never the literal 'nan'."""
    return read_table(spark, data_dir, "adult_notes").select(
        "note_id", text.lowercase("chartext").alias("text")
    )


def note_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each note into words and numbers, removing punctuation and preserving case."""
    return read_table(spark, data_dir, "adult_notes").select(
        "note_id", text.tokenize("chartext").alias("tokens")
    )


def note_content_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``note_words`` with stop words removed. Matching is case-sensitive."""
    return read_documents(spark, data_dir, text.clean_tokens).select(
        "note_id", "tokens"
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each note for the mortality models, removing punctuation and stop words and preserving case."""
    return note_content_words(spark, data_dir).select(
        "note_id",
        F.array_join("tokens", " ").alias("clean_text"),
        F.size("tokens").alias("n_tokens"),
    )


def topic_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each note for the topic models, lowercasing and removing stop words."""
    documents = read_documents(spark, data_dir, text.topic_tokens)
    return documents.select("note_id", "tokens", F.size("tokens").alias("n_tokens"))
