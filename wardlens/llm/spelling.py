"""Group the spelling variants in a corpus under their most frequent form."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.near_words import find_near_pairs
from wardlens.llm.storage import Store, scratch, store

# Matches sequences of ASCII letters and characters in the upper quarter of Latin-1, which holds the accented letters.
WORD_PATTERN = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
CANONICAL_COUNT_RATIO = 2


def extract_word_occurrences(
    documents: DataFrame, pattern: str = WORD_PATTERN
) -> DataFrame:
    """Return a (``doc_id``, ``word``) row for every match of ``pattern`` in the full text, with A-Z lowercased.

    Null and empty texts produce no words, duplicate rows are not deduplicated, and extra columns are ignored.
    """
    matches = F.regexp_extract_all(F.col("text").cast("string"), F.lit(pattern), 0)
    # ``lower`` is much faster than ``translate``, but would also change non-ASCII letters.
    is_ascii = F.length("run") == F.octet_length("run")
    translated = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    word = F.when(is_ascii, F.lower("run")).otherwise(translated)
    exploded = documents.select("doc_id", F.explode_outer(matches).alias("run")).where(
        F.col("run").isNotNull()
    )
    return exploded.select("doc_id", word.alias("word"))


def group_spellings(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    form_ratio: float = CANONICAL_COUNT_RATIO,
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and a count ``n`` >= ``min_count``.

    Two such words are neighbours if their Levenshtein distance in code points is 1; ``n_near`` is a word's neighbour
    count. Its canonical ``form`` is its most frequent neighbour, with ties broken by code-point order, provided that
    neighbour's count ``form_n`` is at least ``form_ratio`` times ``n``; otherwise both are null. ``root`` is the last
    word in the chain of canonical forms.

    ``occurrences`` has one row per occurrence of a ``word``. Null words and extra columns are ignored, long words
    are not truncated, and empty input returns no rows.
    """
    if form_ratio <= 1:
        raise ValueError(
            "form_ratio must be above 1, or forms could lead round in a circle"
        )
    words = occurrences.select("word").where(F.length("word") >= min_length)
    with scratch(occurrences.sparkSession) as materialize:
        vocabulary = materialize(
            words.groupBy("word")
            .agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count)
        )
        forms = materialize(
            _with_canonical_forms(
                vocabulary, find_near_pairs(vocabulary, materialize), form_ratio
            )
        )
        with_roots = forms.join(
            _resolve_roots(forms, materialize), "word", "left"
        ).withColumn("root", F.coalesce("root", "word"))
        return store(with_roots.select("word", "form", "root", "n", "n_near", "form_n"))


def _with_canonical_forms(
    vocabulary: DataFrame, pairs: DataFrame, form_ratio: float
) -> DataFrame:
    symmetric_pairs = pairs.selectExpr(
        "stack(2, word, other, other_n, other, word, n) AS (word, form, form_n)"
    )
    most_frequent = F.min(F.struct(-F.col("form_n"), "form", "form_n")).alias("best")
    neighbours = symmetric_pairs.groupBy("word").agg(
        F.count("*").alias("n_near"), most_frequent
    )
    canonical_form = F.when(
        F.col("best.form_n") >= form_ratio * F.col("n"), F.col("best")
    )
    forms = (
        vocabulary.join(neighbours, "word", "left")
        .fillna(0, ["n_near"])
        .withColumn("best", canonical_form)
    )
    return forms.select("word", "n", "n_near", "best.form", "best.form_n")


def _resolve_roots(forms: DataFrame, materialize: Store) -> DataFrame:
    """Resolve the ``root`` of each word that has a canonical form, using pointer jumping.

    Chains are short because counts grow geometrically along them, and each join doubles the distance covered.
    Resolved words are not looked up again. Both join sides are plain scans, so Spark can split a skewed root key.
    """
    pointers = forms.dropna(subset="form").select(
        "word", F.col("form").alias("root"), F.lit(False).alias("is_final")
    )
    while not (unresolved := pointers.where("NOT is_final")).isEmpty():
        joined = unresolved.join(
            pointers.toDF("root", "further", "ends_there"), "root", "left"
        )
        updated = joined.select(
            "word", F.coalesce("further", "root"), F.coalesce("ends_there", F.lit(True))
        )
        pointers = materialize(pointers.where("is_final").union(updated))
    return pointers.drop("is_final")
