"""Helpers for reading a corpus, building document keys and filtering documents by an operator's results."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.storage import broadcast_if_small, store
from wardlens.operators.partitioning import get_parallelism
from wardlens.session import QUERY_SETTINGS, apply_default_settings

IDENTITY_COLUMNS = ("doc_id", "text_hash")
IDENTITY_SCHEMA = "doc_id long, text_hash long"
STREAM_BATCHES = 4

# Cap Arrow batches by bytes: Spark's default limit is 10,000 rows, and documents can be arbitrarily large.
_SETTINGS = {
    **QUERY_SETTINGS,
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``embeddings`` Parquet table from a corpus directory.

    Documents stored in a few small files are repartitioned, since each file may be a single row group.
    """
    df = apply_default_settings(spark, _SETTINGS).read.parquet(
        f"{data_dir}/{table}.parquet"
    )
    is_underpartitioned = df.rdd.getNumPartitions() < get_parallelism(df) and 2 * len(
        df.inputFiles()
    ) < get_parallelism(df)
    return (
        df.repartition(get_parallelism(df))
        if table == "documents" and is_underpartitioned
        else df
    )


def stream_documents(
    spark: SparkSession, data_dir: str, n_batches: int = STREAM_BATCHES
) -> DataFrame:
    """Read a corpus's ``documents`` as a stream, splitting the existing files into about ``n_batches`` micro-batches."""
    path = f"{data_dir}/documents.parquet"
    static_df = spark.read.parquet(path)
    files = static_df.inputFiles()
    reader = spark.readStream.schema(static_df.schema).option(
        "maxFilesPerTrigger", math.ceil(len(files) / n_batches)
    )
    # The streaming file source accepts a directory or a glob pattern, but not a single file.
    return reader.parquet(
        f"{data_dir}/{{documents.parquet}}"
        if files[0].endswith("/documents.parquet")
        else path
    )


def select_text_bytes(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the task input: ``doc_id``, ``text_hash``, ``extra_columns`` and ``text`` as non-null UTF-8 bytes."""
    apply_default_settings(documents.sparkSession, _SETTINGS)
    return documents.select(
        *_identity_columns(),
        *extra_columns,
        _text_or_empty().cast("binary").alias("text"),
    )


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Remove documents that match the ``rejected`` rows of an operator's result, preserving all columns."""
    rejected_keys = broadcast_if_small(
        store(_select_identity_keys(rejected).distinct())
    )
    return (
        _with_identity_key(documents)
        .join(rejected_keys, "identity", "left_anti")
        .select("row.*")
    )


def filter_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Like ``exclude_documents``, but use the ``kept`` flag. A key that is both kept and rejected retains one row."""
    rejected = decisions.where(~F.col("kept"))
    duplicate_keys = store(
        _select_identity_keys(decisions.where("kept")).intersect(
            _select_identity_keys(rejected)
        )
    )
    if duplicate_keys.isEmpty():
        return exclude_documents(documents, rejected)
    duplicates = _with_identity_key(documents).join(
        broadcast_if_small(duplicate_keys), "identity", "left_semi"
    )
    deduplicated = duplicates.groupBy("identity").agg(
        F.min_by("row", F.col("row").cast("string")).alias("row")
    )
    return exclude_documents(documents, rejected).union(deduplicated.select("row.*"))


def filter_documents_by_id(documents: DataFrame, selected: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` for the documents whose id appears in ``selected``."""
    ids = broadcast_if_small(store(selected.select("doc_id").distinct()))
    return documents.select("doc_id", "text").join(ids, "doc_id", "left_semi")


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _identity_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(_text_or_empty()).alias("text_hash"),
    ]


def _with_identity_key(documents: DataFrame) -> DataFrame:
    """Pair each row with a struct join key, which unlike plain columns matches even when the id is null."""
    return documents.select(
        F.struct(*_identity_columns()).alias("identity"), F.struct("*").alias("row")
    )


def _select_identity_keys(result: DataFrame) -> DataFrame:
    return result.select(F.struct(*IDENTITY_COLUMNS).alias("identity"))
