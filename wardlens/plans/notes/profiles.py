"""Corpus statistics for sizing, configuring and validating the text and topic models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.splits import is_binary, is_train
from wardlens.functions.text import risk_terms, topic_tokens
from wardlens.operators.ordering import top_n_per_group
from wardlens.operators.partitioning import sketch_salt
from wardlens.operators.terms import document_frequencies, explode_terms
from wardlens.plans.notes.cleaning import read_documents
from wardlens.plans.notes.vectors import training_vocabulary
from wardlens.plans.topics.study import KEYWORDS, RELATED_WORDS
from wardlens.session import checkpoint

# Gives HyperLogLog distinct counts a relative standard error of 0.6%.
SKETCH_BITS = 15
# A frequent-items sketch of this size has an error below 0.00025 of the total token count, so a threshold of
# 0.00075 reports every term with a relative frequency of at least 0.001 and none below 0.0005.
TRACKED_TERMS = 12_000
MIN_REPORTED_SHARE = 0.00075


def term_mortality_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's mortality odds ratio over the labelled training notes, with a 0.5 continuity correction."""
    notes = read_documents(spark, data_dir, risk_terms).where(
        is_train() & is_binary("mort_icu")
    )
    died = F.col("mort_icu") == 1
    outcome_aggs = [
        F.count_if(died).alias("n_died"),
        F.count_if(~died).alias("n_survived"),
    ]
    n_deaths, n_survivors = notes.agg(*outcome_aggs).first()
    a, b = F.col("n_died"), F.col("n_survived")
    odds_ratio = (
        (a + 0.5) * (n_survivors - b + 0.5) / ((b + 0.5) * (n_deaths - a + 0.5))
    )
    return document_frequencies(notes, *outcome_aggs).select(
        "term", a, b, odds_ratio.alias("odds_ratio")
    )


def keyword_cooccurrence(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Return the top 50 co-occurring words per keyword, ranked by Jaccard similarity of their sets of notes."""
    notes = read_documents(spark, data_dir, topic_tokens)
    keywords = sorted(set(keywords))
    flags = [
        F.array_contains("tokens", keyword).alias(f"has_{i}")
        for i, keyword in enumerate(keywords)
    ]
    cooccurrence_aggs = [
        F.struct(
            F.lit(keyword).alias("keyword"), F.count_if(f"has_{i}").alias("n_both")
        )
        for i, keyword in enumerate(keywords)
    ]
    counts = checkpoint(
        document_frequencies(
            notes.select("tokens", *flags), F.array(*cooccurrence_aggs).alias("shared")
        )
        .select(
            F.col("term").alias("word"),
            F.col("doc_freq").alias("n_word"),
            F.inline("shared"),
        )
        .where(F.col("n_both") > 0)
    )
    keyword_counts = counts.where("word = keyword").select(
        "keyword", F.col("n_word").alias("n_keyword")
    )
    similarities = (
        counts.where("word != keyword")
        .join(F.broadcast(keyword_counts), "keyword")
        .withColumn("overlap", F.expr("n_both / (n_word + n_keyword - n_both)"))
    )
    ranked = top_n_per_group(
        similarities, ["keyword"], [F.desc("overlap"), "word"], RELATED_WORDS
    )
    return ranked.select("keyword", "rank", "word", "n_both", "overlap")


def unseen_term_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-vocabulary (OOV) terms per note category, relative to the note model's training vocabulary.

    ``n_blind_notes`` counts notes with no in-vocabulary terms, for which the model can only predict the base rate.
    """
    vocab = training_vocabulary(spark, data_dir)
    notes = read_documents(spark, data_dir, risk_terms, "noteevents")
    terms = notes.select("row_id", "category", F.explode_outer("tokens").alias("term"))
    is_in_vocab = F.col("doc_freq").isNotNull()
    # A note's in-vocabulary terms aggregate into one row, so only its few OOV terms are shuffled individually.
    per_note_counts = (
        vocab.attach(terms, ["doc_freq"], how="left")
        .groupBy(
            "row_id", "category", F.when(~is_in_vocab, F.col("term")).alias("unseen")
        )
        .agg(F.count("term").alias("n"))
    )
    n_notes = F.count_distinct("row_id")
    is_oov = F.col("unseen").isNotNull()
    return per_note_counts.groupBy("category").agg(
        n_notes.alias("n_notes"),
        F.sum("n").alias("n_terms"),
        F.sum(F.when(is_oov, F.col("n")).otherwise(0)).alias("n_unseen"),
        F.count_distinct("unseen").alias("n_unseen_distinct"),
        (
            n_notes
            - F.count_distinct(F.when(~is_oov & (F.col("n") > 0), F.col("row_id")))
        ).alias("n_blind_notes"),
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact note and token counts and a HyperLogLog estimate of distinct terms, per category and overall."""
    notes = read_documents(spark, data_dir, topic_tokens, "noteevents")
    aggs = [
        *(F.sum(name).alias(name) for name in ("n_notes", "n_tokens")),
        F.hll_union_agg("terms").alias("terms"),
    ]
    category_stats = checkpoint(
        notes.select(
            "category",
            sketch_salt(),
            F.posexplode_outer("tokens").alias("place", "term"),
        )
        .groupBy("category", "lane")
        .agg(
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("n_notes"),
            F.count("term").alias("n_tokens"),
            F.hll_sketch_agg("term", SKETCH_BITS).alias("terms"),
        )
        .groupBy("category")
        .agg(*aggs)
    )
    overall_stats = category_stats.agg(F.lit(None).cast("string"), *aggs)
    return (
        category_stats.withColumn("scope", F.lit("category"))
        .union(overall_stats.withColumn("scope", F.lit("all")))
        .select(
            "scope",
            "category",
            "n_notes",
            "n_tokens",
            F.hll_sketch_estimate("terms").alias("n_terms"),
        )
        .fillna(0)
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate stop words: terms that account for roughly 0.1% or more of all tokens."""
    terms = explode_terms(
        read_documents(spark, data_dir, topic_tokens, "noteevents"),
        "tokens",
        sketch_salt(),
    )
    top_k = int(2 / MIN_REPORTED_SHARE)
    # Group by a constant: without a grouping key, approx_top_k_combine fails in any task that has no sketches.
    constant_key = (F.col("lane") * 0).alias("lane")
    return (
        terms.groupBy("lane")
        .agg(
            F.expr(f"approx_top_k_accumulate(term, {TRACKED_TERMS})").alias("sketch"),
            F.count("*").alias("n"),
        )
        .select(constant_key, "sketch", "n")
        .groupBy("lane")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {TRACKED_TERMS})").alias("sketch"),
            F.sum("n").alias("total_tokens"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (term, approx_count)",
            "total_tokens",
        )
        .where(F.col("approx_count") >= MIN_REPORTED_SHARE * F.col("total_tokens"))
    )
