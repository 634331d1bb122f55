"""Top-N rankings of model weights, scores and topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.ordering import top_n_per_group
from wardlens.operators.rows import fill_missing_groups


def rank_coefficients(weights: DataFrame, name_col: str, n: int = 5) -> DataFrame:
    """Return the ``n`` largest ('high_risk'), smallest ('low_risk') and nearest-zero ('no_effect') weights.

    Ties are broken by ``name_col``. Rows with a null weight are excluded.
    """
    weight = F.col("weight")
    sort_keys = {"high_risk": -weight, "low_risk": weight, "no_effect": F.abs(weight)}
    risk_groups = F.array(
        *(
            F.struct(F.lit(g).alias("risk_group"), key.alias("key"))
            for g, key in sort_keys.items()
        )
    )
    long_df = weights.where(weight.isNotNull()).select(
        name_col, weight, F.inline(risk_groups)
    )
    return top_n_per_group(long_df, ["risk_group"], ["key", name_col], n).select(
        "risk_group", "rank", name_col, weight
    )


def select_best_by_score(
    candidates: DataFrame, score: str, tiebreaker: str
) -> DataFrame:
    """Return the row with the highest score, breaking ties by the lowest ``tiebreaker``."""
    return candidates.orderBy(F.desc(score), tiebreaker).limit(1)


def top_terms(
    topic_terms: DataFrame, n: int, by: Sequence[str] = ("topic",)
) -> DataFrame:
    """Return each topic's ``n`` highest-weighted terms with their ``rank``, breaking ties in code-point order."""
    return top_n_per_group(topic_terms, by, [F.desc("weight"), "term"], n)


def find_keyword_topics(topic_terms: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return each keyword's highest-weighted ``topic`` (lowest ID on ties), or null for an unknown keyword."""
    keywords = sorted(set(keywords))
    weights = topic_terms.where(F.col("term").isin(keywords)).select(
        F.col("term").alias("keyword"), "topic", F.col("weight").alias("keyword_weight")
    )
    best_topics = top_n_per_group(
        weights, ["keyword"], [F.desc("keyword_weight"), "topic"], 1
    ).drop("rank")
    return fill_missing_groups(best_topics, [], keyword=keywords)


def related_words(keyword_topics_df: DataFrame, top_terms_df: DataFrame) -> DataFrame:
    """Join the output of ``find_keyword_topics`` to ``top_terms``. An unknown keyword gets one row with rank 0."""
    return keyword_topics_df.join(top_terms_df, "topic", "left").select(
        "keyword",
        F.coalesce("rank", F.lit(0)).alias("rank"),
        "topic",
        "keyword_weight",
        F.col("term").alias("word"),
        "weight",
    )
