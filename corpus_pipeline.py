"""Pipeline that converts raw documents to training token ids using the ``wardlens.llm`` operators.

Each stage takes (spark, docs, sf_dir), where ``docs`` is the previous stage's output and ``sf_dir`` is the corpus
directory with ``documents``, ``labels`` and ``benchmark``. All stages but the last preserve the columns of ``docs``.

In every stage, null text is treated as empty, long text is never truncated, rows with null or duplicate ids are
evaluated on their own text, extra columns pass through regardless of name, and empty input yields empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.corpus import (
    filter_kept_documents,
    read_corpus_table,
    exclude_documents,
)
from wardlens.llm.decontamination import detect_contamination
from wardlens.llm.line_dedup import drop_repeated_lines
from wardlens.llm.queries import TOXICITY_THRESHOLD, piece_ids, train_toxicity_model
from wardlens.llm.simhash import find_near_duplicate_groups
from wardlens.llm.toxicity import score_toxicity
from wardlens.session import build_session
from wardlens.sources.files import working_tables
from wardlens.sources.results import ResultStore


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a model trained on the corpus labels. Identical texts get the same result."""
    scores = score_toxicity(docs, train_toxicity_model(spark, sf_dir))
    return exclude_documents(docs, scores.where(F.col("score") >= TOXICITY_THRESHOLD))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each under the smallest document id, and update ``n_chars``.

    Rows are kept even if all their lines are removed. Rows with no removed lines are unchanged, so null text stays null.
    """
    document = F.col("document")
    updated_document = document.withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        updated_document = updated_document.withField(
            "n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(F.col("n_dropped") > 0, updated_document).otherwise(document)
    return drop_repeated_lines(docs).select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, choosing the smallest id. Duplicate rows and blank texts also form groups."""
    return filter_kept_documents(
        docs, find_near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return exclude_documents(
        docs,
        detect_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark")).where(
            "contaminated"
        ),
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, best-scoring SentencePiece ``ids``, and whether they round-trip."""
    return piece_ids(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in a corpus directory and return the final stage's output.

    Each output is written as Parquet under ``output_dir``, or the shared directory, and read back for the next stage.
    Rerunning with the same ``output_dir`` resumes after the last completed stage. A stage's intermediate tables, such
    as its model or index, are deleted once its output is written.
    """
    result_store = ResultStore.open(
        spark, output_dir, input=sf_dir, stages=[name for name, _ in STAGES]
    )
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with working_tables(spark):
            docs = (
                result_store.read(name)
                if result_store.has(name)
                else result_store.store(name, stage(spark, docs, sf_dir))
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and encode the documents of a corpus."
    )
    parser.add_argument(
        "--input", required=True, help="corpus folder with Parquet tables"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for each stage's result; name it again to resume",
    )
    options = parser.parse_args()
    run(build_session(), options.input, options.output).show()
