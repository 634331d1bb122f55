"""Select the number of topics by coherence and find words related to keywords."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.text import topic_tokens
from wardlens.models.topic_training import Corpus
from wardlens.models.topics import TopicModel
from wardlens.operators.coherence import umass_coherence, with_model_coherence
from wardlens.operators.ranking import (
    select_best_by_score,
    find_keyword_topics,
    related_words,
)
from wardlens.plans.notes.cleaning import read_documents
from wardlens.sources.results import ResultStore, table_name

SEED = 100
TOPIC_COUNTS = (20, 50, 100)
KEYWORDS = ("respiratory", "vomiting", "urine", "pulse")
COHERENCE_TERMS = 20
RELATED_WORDS = 50


class TopicStudy:
    """Fit and compare topic models on a table of notes. Each step's output is saved and reused if it exists."""

    def __init__(
        self, documents: DataFrame, sizes: Sequence[int], results: ResultStore
    ):
        self.documents = documents
        self.sizes = sorted(set(sizes))
        self.results = results

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        sizes: Sequence[int],
    ) -> TopicStudy:
        """Create or resume a study of all notes in ``data_dir``."""
        documents = read_documents(spark, data_dir, topic_tokens).select(
            "note_id", "tokens"
        )
        results = ResultStore.open(
            spark,
            output_dir,
            job="topics",
            input=data_dir,
            topic_counts=sorted(set(sizes)),
        )
        return cls(documents, sizes, results)

    @cached_property
    def corpus(self) -> Corpus:
        """The corpus of notes, tokenised once and shared by all steps."""
        return Corpus.of(self.documents, "note_id", SEED)

    @cached_property
    def models(self) -> TopicModel:
        """One model per topic count, fitted in a single pass, checkpointed to ``training`` and saved as ``models``."""
        model_store = self.results.folder("models")
        training_store = self.results.folder("training")
        return TopicModel.load(model_store) or self.corpus.fit(
            self.sizes, progress=training_store
        ).save(model_store)

    @cached_property
    def topics(self) -> DataFrame:
        """Each topic's top terms, its coherence and its model's mean coherence, saved as ``topics``."""
        return self.results.table("topics", self._score_topics)

    @cached_property
    def coherence(self) -> DataFrame:
        """The mean coherence for each topic count, saved as ``coherence``."""
        return self.results.table(
            "coherence",
            lambda: self.topics.select("num_topics", "model_coherence").distinct(),
        )

    @cached_property
    def best_size(self) -> int:
        """The topic count with the highest coherence; the smallest on ties or if there is too little text to score."""
        best_row = select_best_by_score(
            self.coherence, "model_coherence", "num_topics"
        ).first()
        return best_row.num_topics if best_row else self.sizes[0]

    def best_model(self) -> TopicModel:
        """Return the selected model and save it separately as ``best_model``, for use with ``TopicModel.load``."""
        return self.models.only(self.best_size).save(self.results.folder("best_model"))

    def _score_topics(self) -> DataFrame:
        topic_keys = ["num_topics", "topic"]
        scores = umass_coherence(
            self.models.top_terms(COHERENCE_TERMS), topic_keys, self.corpus.documents
        )
        return with_model_coherence(scores, ["num_topics"]).select(
            *topic_keys,
            "top_terms",
            F.col("coherence").alias("topic_coherence"),
            "model_coherence",
        )


def topic_count_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic_counts: Sequence[int] = TOPIC_COUNTS,
) -> DataFrame:
    """Return each candidate model's topics with their UMass coherence. ``is_best`` flags the selected model."""
    study = TopicStudy.open(spark, data_dir, output_dir, topic_counts)
    study.best_model()
    return study.topics.withColumn("is_best", F.col("num_topics") == study.best_size)


def best_topic_count(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic_counts: Sequence[int] = TOPIC_COUNTS,
) -> DataFrame:
    """Return the topic count and coherence score of the most coherent model."""
    study = TopicStudy.open(spark, data_dir, output_dir, topic_counts)
    return select_best_by_score(study.coherence, "model_coherence", "num_topics")


def keyword_related_words(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keywords: Sequence[str] = KEYWORDS,
    topic_counts: Sequence[int] = TOPIC_COUNTS,
) -> DataFrame:
    """Return the top 50 words of the topic in which each keyword is most probable, using the most coherent model.

    Results are saved under ``related_words``. Rerunning with different keywords reuses the fitted models.
    """
    keywords = sorted({keyword.lower() for keyword in keywords})
    study = TopicStudy.open(spark, data_dir, output_dir, topic_counts)

    def compute_related_words() -> DataFrame:
        model = study.best_model()
        words = related_words(
            find_keyword_topics(model.weights(), keywords),
            model.top_terms(RELATED_WORDS),
        )
        return words.select(
            "keyword",
            "rank",
            F.lit(study.best_size).alias("num_topics"),
            "topic",
            "word",
            "weight",
        )

    return study.results.folder("related_words").table(
        table_name(",".join(keywords)), compute_related_words
    )
