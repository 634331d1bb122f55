"""Fit a single topic model, infer each note's topic mixture and predict mortality from the mixtures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.numeric import sigmoid
from wardlens.functions.splits import is_binary, is_test, is_train
from wardlens.functions.text import topic_tokens
from wardlens.models.logistic import LinearModel, RegressionSpec, fit_logistic
from wardlens.operators.ordering import OrderedGroups, position
from wardlens.operators.ranking import find_keyword_topics
from wardlens.plans.evaluation import store_evaluation
from wardlens.plans.mortality.cohort import LABEL
from wardlens.plans.notes.cleaning import read_documents
from wardlens.plans.topics.study import KEYWORDS, RELATED_WORDS, TopicStudy
from wardlens.sources.results import ResultStore, work_table

NUM_TOPICS = 20
STRENGTH = 1.0


def lda_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_topics: int = NUM_TOPICS,
) -> DataFrame:
    """Fit a topic model on all notes, save it and return each term's probability and rank in each topic."""
    weights = (
        TopicStudy.open(spark, data_dir, output_dir, [num_topics])
        .models.weights()
        .drop("num_topics")
    )
    ranked = (
        OrderedGroups.of(weights, ["topic"], [F.desc("weight"), "term"])
        .add(rank=position())
        .rows()
    )
    return ranked.select("topic", "term", "weight", "rank", "prior")


def topic_top_terms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_topics: int = NUM_TOPICS,
) -> DataFrame:
    """Return the top 50 terms of each topic by weight."""
    model = TopicStudy.open(spark, data_dir, output_dir, [num_topics]).models
    return model.top_terms(RELATED_WORDS).select("topic", "rank", "term", "weight")


def keyword_topic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_topics: int = NUM_TOPICS,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Return the topic in which each keyword is most probable, or null if the keyword appears in no note."""
    model = TopicStudy.open(spark, data_dir, output_dir, [num_topics]).models
    return find_keyword_topics(
        model.weights(), [keyword.lower() for keyword in keywords]
    )


def note_topic_mixtures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_topics: int = NUM_TOPICS,
) -> DataFrame:
    """Return each note's topic mixture and dominant topic. Both are null for notes without tokens."""
    study = TopicStudy.open(spark, data_dir, output_dir, [num_topics])
    mixtures = study.models.mixtures(
        study.corpus.documents.select("note_id", "n_tokens", "tokens"), "note_id"
    )
    return mixtures.withColumn(
        "top_topic", F.expr("int(array_position(mixture, array_max(mixture)) - 1)")
    )


def topic_feature_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_topics: int = NUM_TOPICS,
) -> DataFrame:
    """Predict mortality from each labelled note's topic mixture and save the test metrics.

    Both the topic model and the logistic regression are fitted on the training split only. Notes with no
    in-vocabulary tokens get an all-zero mixture.
    """
    notes = (
        read_documents(spark, data_dir, topic_tokens)
        .where(is_binary("train"))
        .drop("icustay_id")
    )
    results = ResultStore.open(
        spark, output_dir, job="topic risk", input=data_dir, num_topics=num_topics
    )

    def compute_mixtures() -> DataFrame:
        documents = work_table(notes)
        lda = TopicStudy(
            documents.where(is_train()).select("note_id", "tokens"),
            [num_topics],
            results,
        ).models
        mixtures = lda.mixtures(documents.where(is_binary(LABEL)), "note_id")
        return mixtures.withColumn(
            "mixture", F.coalesce("mixture", F.array_repeat(F.lit(0.0), num_topics))
        )

    topic_columns = {
        f"topic_{topic}": F.col("mixture")[topic] for topic in range(num_topics)
    }
    features = results.table("mixtures", compute_mixtures).withColumns(topic_columns)
    specs = {"topics": RegressionSpec(list(topic_columns), (), STRENGTH, is_train())}
    weights = results.table(
        "risk_model",
        lambda: fit_logistic(features, LABEL, specs)["topics"].to_table(spark),
    )
    model = LinearModel.from_table(weights, features.columns)
    scored = (
        features.where(F.lit(model.is_fitted))
        .withColumn("probability", sigmoid(model.margin()))
        .drop(*topic_columns)
    )
    store_evaluation(
        results,
        scored.where(is_test()).withColumn("model", F.lit("topics")),
        "model",
        ["topics"],
        LABEL,
    )
    return scored
