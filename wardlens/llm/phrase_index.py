"""A positional inverted index of a corpus, with phrase and proximity search.

The index is partitioned by document. A *segment* holds several megabytes of documents with consecutively numbered
words, and is stored as one row with a posting list per term. Posting lists therefore stay short even for a word that
makes up a third of the corpus, and a search finds all the lists it needs in the current row.

The index is never shuffled. Instead, the phrases are broadcast in blocks of bounded size, and each block costs one
index scan. Only matches produce output rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.llm.batches import split_batches_by_bytes, broadcast_per_worker
from wardlens.llm.corpus import IDENTITY_COLUMNS, IDENTITY_SCHEMA, select_text_bytes
from wardlens.llm.postings import PhraseBlock, Segment, invert, term_sizes
from wardlens.llm.storage import LARGE_ROW_WRITE_OPTIONS, scratch, store

SEGMENT_BYTES = 12 << 20
# Target size of a broadcast block of phrases. Long texts are split into chunks to fit.
BLOCK_BYTES = 16 << 20
PIECE_WORDS = 10_000
# Columns that uniquely identify a corpus row in the index, even among duplicate rows.
LOCATION_COLUMNS = ("segment", "start")
_SCHEMA = (
    "segment long, terms binary, sizes binary, gaps binary, "
    f"documents array<struct<start long, {IDENTITY_SCHEMA}, n_words long>>"
)
_SPAN_SCHEMA = f"segment long, start long, {IDENTITY_SCHEMA}, item_id string, first_word long, last_word long"


@dataclass(frozen=True)
class PhraseIndex:
    """An inverted index stored as a single table, with one row per segment as produced by ``invert``."""

    rows: DataFrame

    @classmethod
    def build(cls, documents: DataFrame, path: str | None = None) -> PhraseIndex:
        """Index all words, as defined by ``split_words``, and store the result at ``path`` or in the shared folder."""

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment_id, batch in enumerate(
                split_batches_by_bytes(batches, SEGMENT_BYTES),
                TaskContext.get().partitionId() << 32,
            ):
                yield invert(batch, segment_id)

        return cls(
            store(
                select_text_bytes(documents).mapInArrow(index_partition, _SCHEMA),
                path,
                LARGE_ROW_WRITE_OPTIONS,
            )
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PhraseIndex:
        """Load an existing index from ``path``."""
        return cls(spark.read.parquet(path))

    def documents(self) -> DataFrame:
        """Return the location, identity and ``n_words`` of each indexed row."""
        return self.rows.select("segment", F.inline("documents"))

    def search(
        self, phrases: DataFrame, slop: int = 0, window: int | None = None
    ) -> DataFrame:
        """Find occurrences of ``phrases``, given as rows with a string ``item_id`` and a ``words`` array.

        If ``window`` is set, each sliding window of that many words is a phrase; a shorter row is a single phrase.

        A match is anchored on an occurrence of the phrase's rarest word, with ties going to the earliest. Every other
        word must be in the same document, within ``slop`` positions of its expected position; the earliest such
        occurrence is used. Overlapping matches of the same item are merged. Each resulting span is a row with the
        document's location and identity, ``item_id``, and the zero-based ``first_word`` and ``last_word``.
        """
        with scratch(phrases.sparkSession) as materialise:
            chunks = materialise(
                _chunk_phrases(phrases, window).withColumn(
                    "piece", F.monotonically_increasing_id()
                )
            )
            n_bytes = (
                chunks.agg(
                    F.sum(F.octet_length(F.array_join("words", " ")) + 1)
                ).first()[0]
                or 1
            )
            n_blocks = math.ceil(n_bytes / BLOCK_BYTES)
            block_id = F.pmod(F.xxhash64("piece"), n_blocks)
            matches = (
                self._matches(chunks.where(block_id == i).toArrow(), slop, window)
                for i in range(n_blocks)
            )
            return store(
                next(matches)
                if n_blocks == 1
                else _merge_overlapping_spans(
                    reduce(DataFrame.union, map(materialise, matches))
                )
            )

    def _matches(self, block: pa.Table, slop: int, window: int | None) -> DataFrame:
        """Return the matching spans for one block of phrases.

        Exact matches do not depend on the anchor word, so without slop each segment uses its locally rarest word.
        """
        frequencies = (
            self._frequencies(
                pc.list_flatten(block["words"]).unique().cast(pa.binary())
            )
            if slop
            else None
        )
        phrases = broadcast_per_worker(
            self.rows.sparkSession, PhraseBlock, block, window, frequencies
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in _iter_rows(batches):
                yield Segment.of(row).spans(phrases(), slop)

        return self.rows.mapInArrow(search_partition, _SPAN_SCHEMA)

    def _frequencies(self, terms: pa.Array) -> pa.Table:
        """Return the corpus frequency of each term, omitting terms that never occur."""
        broadcast_terms = self.rows.sparkSession.sparkContext.broadcast(terms)

        def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for term_counts in map(term_sizes, _iter_rows(batches)):
                yield term_counts.filter(
                    pc.is_in(term_counts["term"], broadcast_terms.value)
                )

        segment_counts = self.rows.select("terms", "sizes").mapInArrow(
            count_terms, "term binary, size long"
        )
        return segment_counts.groupBy("term").agg(F.sum("size").alias("size")).toArrow()


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _chunk_phrases(phrases: DataFrame, window: int | None) -> DataFrame:
    """Split phrases into chunks that overlap by ``window - 1`` words, so each window falls in exactly one chunk."""
    words = F.col("words")
    if window:
        starts = F.sequence(
            F.lit(1),
            F.greatest(F.size("words") - window + 1, F.lit(1)),
            F.lit(PIECE_WORDS),
        )
        words = F.explode(
            F.transform(
                starts, lambda start: F.slice("words", start, PIECE_WORDS + window - 1)
            )
        )
    return phrases.where(F.size("words") > 0).select("item_id", words.alias("words"))


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans of the same item that came from different blocks."""
    group_cols = [*LOCATION_COLUMNS, *IDENTITY_COLUMNS, "item_id"]
    window_spec = Window.partitionBy(group_cols).orderBy("first_word", "last_word")
    prev_max_end = F.max("last_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", F.coalesce(F.col("first_word") > prev_max_end, F.lit(True))
        )
        .withColumn("span", F.count_if("opens").over(window_spec))
        .groupBy(*group_cols, "span")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
        )
        .drop("span")
    )
