"""Vocabularies, bags of words and TF-IDF in long format. Vocabularies are never pruned or collected to the driver.

*Documents* are rows with an array column ``tokens``; their other columns are passed through.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.numeric import deterministic_sum
from wardlens.operators.ordering import OrderedGroups, position, running_sum
from wardlens.session import checkpoint
from wardlens.sources.results import work_table

MAX_BROADCAST_BYTES = 64 * 2**20
_TERM_OVERHEAD_BYTES = 48


def explode_terms(
    documents: DataFrame, terms: Column | str, *passthrough_cols: Column | str
) -> DataFrame:
    """Explode the array ``terms`` into one row per non-null element, in a ``term`` column.

    Avoids plain ``explode``, before which Spark inserts an empty-array filter that would tokenise every text twice.
    """
    return documents.select(
        *passthrough_cols, F.explode_outer(terms).alias("term")
    ).where(F.col("term").isNotNull())


def term_counts(documents: DataFrame) -> DataFrame:
    """Compute ``term_count`` per document and ``term``. An empty document yields one row with both null.

    Avoids a shuffle by sorting and run-length encoding the tokens within each row.
    """
    passthrough_cols = [name for name in documents.columns if name != "tokens"]
    run_ends = "filter(transform(tokens, (token, i) -> i + 1), i -> NOT tokens[i - 1] <=> get(tokens, i))"
    return (
        documents.withColumn("tokens", F.sort_array("tokens"))
        .withColumn("_ends", F.expr(run_ends))
        .select("*", F.posexplode_outer("_ends").alias("_run", "_end"))
        .select(
            *passthrough_cols,
            F.expr("get(tokens, _end - 1)").alias("term"),
            F.expr("bigint(_end - coalesce(get(_ends, _run - 1), 0))").alias(
                "term_count"
            ),
        )
    )


def document_frequencies(documents: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each term's ``doc_freq``, plus ``extra_aggs`` over the documents that contain it."""
    document_terms = explode_terms(documents, F.array_distinct("tokens"), "*")
    return document_terms.groupBy("term").agg(
        F.count("*").alias("doc_freq"), *extra_aggs
    )


def term_frequencies(counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ``term_counts`` output into ``doc_freq``, ``total_count`` and ``extra_aggs`` per term."""
    return (
        counts.where(F.col("term").isNotNull())
        .groupBy("term")
        .agg(
            F.count("*").alias("doc_freq"),
            F.sum("term_count").alias("total_count"),
            *extra_aggs,
        )
    )


def assign_term_ids(terms: DataFrame) -> DataFrame:
    """Add a contiguous, zero-based ``term_id`` in code-point order."""
    numbered = OrderedGroups.of(terms, [], ["term"]).add(place=position()).rows()
    passthrough_cols = [name for name in terms.columns if name != "term"]
    return numbered.select(
        "term", (F.col("place") - 1).alias("term_id"), *passthrough_cols
    )


def with_idf(terms: DataFrame, n_documents: int) -> DataFrame:
    """Add the smoothed inverse document frequency ``ln((1 + N) / (1 + doc_freq)) + 1``."""
    return terms.withColumn(
        "idf", F.log((1 + n_documents) / (1 + F.col("doc_freq"))) + 1
    )


@dataclass(frozen=True)
class Vocabulary:
    """A materialised lookup table with one row per ``term``. ``frequency`` names the column used to rank terms."""

    table: DataFrame
    frequency: str = "doc_freq"

    def attach(
        self,
        df: DataFrame,
        columns: Sequence[str],
        on: str = "term",
        how: str = "inner",
        stored: bool = False,
    ) -> DataFrame:
        """Join vocabulary columns on ``term`` or ``term_id``, using an 'inner' or 'left' join.

        A vocabulary within ``MAX_BROADCAST_BYTES`` is broadcast whole. Otherwise only the most frequent
        terms are broadcast, up to that limit. They match most rows, including the skewed keys, so only
        rows with rare terms need a shuffle join. This scans ``df`` twice, so it is materialised first
        unless ``stored`` indicates that it already is.
        """
        lookup = self.table.select(on, *columns)
        if self._frequent is None:
            return df.join(F.broadcast(lookup), on, how)
        joined = self._with_frequent(df if stored else work_table(df), columns, on)
        is_rare = F.col("_found").isNull() & F.col(on).isNotNull()
        resolved = joined.where(~is_rare if how == "left" else F.col("_found")).drop(
            "_found"
        )
        return resolved.unionByName(
            joined.where(is_rare).select(df.columns).join(lookup, on, how)
        )

    def sums(
        self,
        counts: DataFrame,
        keys: Sequence[str],
        columns: Sequence[str],
        **values: Column,
    ) -> DataFrame:
        """Compute the ``deterministic_sum`` of each of ``values`` over each document's in-vocabulary terms.

        ``counts`` is ``term_counts`` output. Each value is an expression over ``term_count`` and the vocabulary
        ``columns``, and must be null where they are null. ``counts`` is scanned once: if the vocabulary is too large
        to broadcast, frequent terms are pre-aggregated per document and only rare terms are kept for a shuffle join.
        """
        sum_exprs = [
            deterministic_sum(value).alias(name) for name, value in values.items()
        ]
        if self._frequent is None:
            return (
                self.attach(counts, columns, how="left").groupBy(*keys).agg(*sum_exprs)
            )
        rare_cols = [
            F.when(F.col("_found").isNull(), F.col(name)).alias(name)
            for name in ("term", "term_count")
        ]
        joined = self._with_frequent(counts, columns, "term")
        partial_sums = work_table(
            joined.groupBy(*keys, *rare_cols).agg(
                *sum_exprs, F.count("*").alias("_repeats")
            )
        )
        rare_values = (
            partial_sums.join(self.table.select("term", *columns), "term")
            .withColumn("_repeats", F.explode(F.sequence(F.lit(1), "_repeats")))
            .select(*keys, *(value.alias(name) for name, value in values.items()))
        )
        combined = partial_sums.select(*keys, *values).union(rare_values)
        return combined.groupBy(*keys).agg(
            *(deterministic_sum(F.col(name)).alias(name) for name in values)
        )

    def encode(self, df: DataFrame, stored: bool = False) -> DataFrame:
        """Replace ``term`` with ``term_id``, dropping rows with out-of-vocabulary terms."""
        return self.attach(df, ["term_id"], stored=stored).drop("term")

    def decode(self, df: DataFrame) -> DataFrame:
        """Add the ``term`` for each ``term_id``, dropping rows with unknown IDs."""
        return self.attach(df, ["term"], on="term_id")

    def tfidf(self, counts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Convert materialised ``term_counts`` to a TF-IDF ``weight``, L2-normalised over in-vocabulary terms."""
        raw = F.col("term_count") * F.col("idf")
        l2_norm = F.sqrt(F.sum(raw * raw).over(Window.partitionBy(*keys)))
        return (
            self.attach(counts, ["idf"], stored=True)
            .withColumn("weight", raw / l2_norm)
            .drop("term_count", "idf")
        )

    def _with_frequent(
        self, df: DataFrame, columns: Sequence[str], on: str
    ) -> DataFrame:
        return df.join(
            F.broadcast(
                self._frequent.select(on, *columns, F.lit(True).alias("_found"))
            ),
            on,
            "left",
        )

    @cached_property
    def _frequent(self) -> DataFrame | None:
        """The most frequent terms within the broadcast size limit, or None if the whole vocabulary fits."""
        row_bytes = F.octet_length("term") + _TERM_OVERHEAD_BYTES
        if (self.table.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES:
            return None
        ranked = OrderedGroups.of(self.table, [], [F.desc(self.frequency), "term"]).add(
            _bytes=running_sum(row_bytes)
        )
        return checkpoint(ranked.rows().where(F.col("_bytes") <= MAX_BROADCAST_BYTES))
