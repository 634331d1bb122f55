"""Streaming jobs for clinical notes. Late-arriving notes are never dropped."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.functions.text import topic_tokens
from wardlens.models.text_model import TextModel
from wardlens.models.topic_training import Corpus
from wardlens.models.topics import TopicModel
from wardlens.operators.partitioning import ensure_min_partitions
from wardlens.operators.terms import term_counts, term_frequencies
from wardlens.plans.review.reports import pair_stays_with_summaries
from wardlens.plans.topics.mixtures import NUM_TOPICS
from wardlens.plans.topics.study import SEED
from wardlens.session import run_concurrently
from wardlens.sources.files import temporary_folder
from wardlens.sources.incremental import (
    ADDRESS_COLUMN,
    AppendTable,
    HashBuckets,
    HistoryTable,
)
from wardlens.sources.results import ResultStore
from wardlens.sources.schemas import DISCHARGE_SUMMARY
from wardlens.streaming.batches import process_available_batches, upsert_changes


def track_stay_summaries(
    stays: DataFrame, notes: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Join each stay to all of the patient's discharge summaries, in any arrival order, and append to ``pairs``.

    A matching row may arrive years later, so neither side can be evicted. Both are stored as tables rather
    than as streaming join state, and each batch reads only the Parquet pages for its own patients.
    """
    stays = stays.select("subject_id", "hadm_id", "icustay_id", "intime", "outtime")
    summaries = notes.where(F.col("category") == DISCHARGE_SUMMARY).select(
        "subject_id", "row_id", "text"
    )
    results = ResultStore.open(
        stays.sparkSession, output_dir, job="stay summaries", sorted_by=ADDRESS_COLUMN
    )
    buckets = HashBuckets.of(results, "subject_id")
    join_keys = ["subject_id"]
    stay_history = HistoryTable(results.folder("stays"), stays.schema, buckets)
    summary_history = HistoryTable(
        results.folder("summaries"), summaries.schema, buckets
    )
    pairs_table = AppendTable(
        results.folder("pairs"),
        StructType.fromDDL(
            "subject_id bigint, icustay_id bigint, note_row_id bigint, icustay_seconds bigint, discharge_summary string"
        ),
    )

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_stays, new_summaries = run_concurrently(
            results.spark,
            [
                lambda: stay_history.append(batch_id, batch_df.where("is_stay")),
                lambda: summary_history.append(
                    batch_id, batch_df.where("is_stay IS NULL")
                ),
            ],
        )
        new_stay_pairs, existing_stay_pairs = run_concurrently(
            results.spark,
            [
                lambda: pair_stays_with_summaries(
                    new_stays,
                    summary_history.matching(new_stays, join_keys, batch_id + 1),
                ),
                lambda: pair_stays_with_summaries(
                    stay_history.matching(new_summaries, join_keys, batch_id),
                    new_summaries,
                ),
            ],
        )
        pairs_table.append(batch_id, new_stay_pairs.union(existing_stay_pairs))

    process_available_batches(
        stays.withColumn("is_stay", F.lit(True)).unionByName(
            summaries, allowMissingColumns=True
        ),
        join_batch,
        results,
    )
    return pairs_table.read()


def track_vocabulary(
    notes: DataFrame, stop_words: Sequence[str], output_dir: str | None = None
) -> DataFrame:
    """Update ``vocabulary`` with each token's document frequency, total count and earliest chart time."""
    documents = notes.select(
        "charttime", topic_tokens("text", stop_words).alias("tokens")
    )
    vocabulary = term_frequencies(
        term_counts(documents), F.min("charttime").alias("first_charttime")
    )
    results = ResultStore.open(
        notes.sparkSession,
        output_dir,
        job="vocabulary stream",
        stop_words=sorted(stop_words),
    )
    return upsert_changes(vocabulary, results, "vocabulary")


def score_arriving_notes(
    notes: DataFrame, model: Callable[[], DataFrame], output_dir: str | None = None
) -> DataFrame:
    """Append each note's mortality risk to ``scores``, using a stored model that is never retrained."""
    results = ResultStore.open(notes.sparkSession, output_dir, job="note scores")
    text_model = TextModel.from_table(results.table("model", model))
    schema = StructType.fromDDL("row_id bigint, subject_id bigint, probability double")
    scores_table = AppendTable(results.folder("scores"), schema)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        scores_table.append(batch_id, text_model.score(batch_df, "text"))

    process_available_batches(
        notes.select("row_id", "subject_id", "text"), score_batch, results
    )
    return scores_table.read()


def update_topic_model(
    notes: DataFrame,
    stop_words: Sequence[str],
    output_dir: str | None = None,
    num_topics: int = NUM_TOPICS,
) -> TopicModel:
    """Train incrementally on each micro-batch, using the batch fit's update rule, and return the latest model.

    New words are added to the vocabulary, and each batch saves a model version under ``models``. Unlike the other
    streaming jobs, the result depends on batch boundaries, though restarts still do not affect it.
    """
    settings = {
        "job": "topic stream",
        "num_topics": num_topics,
        "stop_words": sorted(stop_words),
    }
    results = ResultStore.open(notes.sparkSession, output_dir, **settings)
    model_store = results.folder("models")

    def load_latest_model(before: str | None = None) -> TopicModel:
        versions = [
            name
            for name in reversed(model_store.names())
            if before is None or name < before
        ]
        saved_models = (TopicModel.load(model_store.folder(name)) for name in versions)
        return next(filter(None, saved_models), None) or TopicModel.untrained(
            results.spark, [num_topics], SEED
        )

    def train_on_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = f"{batch_id:010d}"
        model = load_latest_model(before=version)
        documents = ensure_min_partitions(batch_df).select(
            "row_id", topic_tokens("text", stop_words).alias("tokens")
        )
        corpus = Corpus.of(documents, "row_id", SEED, model.topics.n_documents)
        with temporary_folder(results.spark) as progress_dir:
            corpus.teach(model, progress=ResultStore(results.spark, progress_dir)).save(
                model_store.folder(version)
            )

    process_available_batches(notes.select("row_id", "text"), train_on_batch, results)
    return load_latest_model()
