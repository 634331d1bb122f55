"""Benchmark contamination detection for training corpora."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.corpus import IDENTITY_COLUMNS
from wardlens.llm.phrase_index import LOCATION_COLUMNS, PhraseIndex

# Matches words as the index defines them: runs of anything but ASCII control characters, spaces, punctuation and capitals.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def detect_contamination(
    corpus: DataFrame | PhraseIndex,
    benchmark: DataFrame,
    window_words: int = 10,
    slop: int = 0,
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and a ``contaminated`` flag for each document.

    ``corpus`` is a DataFrame of documents, or a prebuilt index for reuse across benchmarks. ``benchmark`` has
    ``item_id`` and ``text``. Each n-gram of ``window_words`` words in an item is searched as a phrase, with ``slop``
    as in ``PhraseIndex.search``; a shorter item is a single phrase. ``n_hit`` counts the words covered by matches.
    ``item_ids`` are strings sorted lexicographically, and ``spans`` lists ``first_word``, ``last_word`` and ``item_id``.

    Null or empty text in a document or item has no words, and long text is not truncated. Items that share an id are
    treated as one item. Items with a null id count towards ``n_hit`` but are omitted from ``item_ids``. Every corpus
    row gets a result regardless of its id. Extra columns are ignored, an empty benchmark flags no documents, and an
    empty corpus returns no rows.
    """
    index = corpus if isinstance(corpus, PhraseIndex) else PhraseIndex.build(corpus)
    matches = index.search(tokenize_benchmark(benchmark), slop, window_words)
    span = F.struct("first_word", "last_word", "item_id")
    hits = matches.groupBy(*LOCATION_COLUMNS).agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    spans = F.coalesce("spans", F.array())
    return (
        index.documents()
        .join(hits, list(LOCATION_COLUMNS), "left")
        .select(
            *IDENTITY_COLUMNS,
            "n_words",
            _count_covered_words(spans).alias("n_hit"),
            F.array_sort(F.array_distinct(F.array_compact(spans["item_id"]))).alias(
                "item_ids"
            ),
            spans.alias("spans"),
            F.col("spans").isNotNull().alias("contaminated"),
        )
    )


def tokenize_benchmark(benchmark: DataFrame) -> DataFrame:
    """Split each benchmark item into ``words`` and cast its ``item_id`` to a string."""
    lowercase_text = F.translate(
        F.col("text").cast("string"), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0)
    return benchmark.select(F.col("item_id").cast("string"), words.alias("words"))


def _count_covered_words(sorted_spans: Column) -> Column:
    def build_state(n_words: Column, end: Column) -> Column:
        return F.struct(
            n_words.cast("long").alias("n_words"), end.cast("long").alias("end")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["last_word"] + 1)
        return build_state(
            acc["n_words"] + end - F.greatest(acc["end"], span["first_word"]), end
        )

    return F.aggregate(sorted_spans, build_state(F.lit(0), F.lit(0)), merge_span)[
        "n_words"
    ]
