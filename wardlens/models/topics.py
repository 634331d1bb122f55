"""Storage, inspection and inference for latent Dirichlet allocation models, held as a table with one row per term.

*Documents* are rows with a unique key and an array column ``tokens``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.functions.arrays import from_matrix, to_matrix
from wardlens.models.topic_inference import BagsOfWords, infer_document_topics
from wardlens.operators.partitioning import get_parallelism, repartition_by_group
from wardlens.operators.ranking import top_terms
from wardlens.operators.terms import explode_terms
from wardlens.session import create_local_dataframe
from wardlens.sources.results import ResultStore

INFERENCE_TOLERANCE = 1e-5
MIN_BLOCK_TOKENS = 20_000
MAX_BLOCK_TOKENS = 2_000_000
MAX_BROADCAST_BYTES = 32 * 2**20

TERMS_SCHEMA = "term string, counts array<float>"
_MODEL_FIELDS = ("seed", "n_terms", "term_bytes", "n_documents", "updates")
_TOPICS_SCHEMA = "num_topics int, topic int, total double, prior double, " + ", ".join(
    f"{name} long" for name in _MODEL_FIELDS
)


@dataclass(frozen=True)
class TopicParams:
    """Per-topic parameters. The topics of all model ``sizes`` are concatenated, both here and in each term's counts."""

    sizes: tuple[int, ...]
    totals: np.ndarray
    prior: np.ndarray
    seed: int
    n_terms: int = 0
    term_bytes: int = 0
    n_documents: int = 0
    updates: int = 0

    @property
    def n_bytes(self) -> int:
        """The size of the term counts table in bytes."""
        return self.term_bytes + self.n_terms * 4 * len(self.prior)

    def spans(self) -> dict[int, slice]:
        """Map each model size to its slice of the concatenated topics."""
        return {
            size: slice(end - size, end)
            for size, end in zip(self.sizes, np.cumsum(self.sizes).tolist())
        }

    def labels(self) -> tuple[np.ndarray, np.ndarray]:
        """Return ``num_topics`` and ``topic`` for each position in the concatenated topics."""
        topic_ids = np.concatenate(
            [np.arange(size, dtype=np.int32) for size in self.sizes]
        )
        return np.repeat(self.sizes, self.sizes).astype(np.int32), topic_ids

    def smoothing(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the smoothing pseudocounts (1 / num_topics) and the smoothed topic totals."""
        pseudocounts = 1 / self.labels()[0]
        return pseudocounts, self.totals + pseudocounts * max(self.n_terms, 1)

    def probabilities(self, counts: pa.Array) -> np.ndarray:
        """Convert term counts to smoothed per-topic probabilities."""
        pseudocounts, totals = self.smoothing()
        return (to_matrix(counts, len(totals)) + pseudocounts) / totals


@dataclass(frozen=True)
class TopicModel:
    """One or more LDA models. ``terms`` holds each ``term`` with its expected ``counts`` per topic."""

    terms: DataFrame
    topics: TopicParams

    @classmethod
    def untrained(
        cls, spark: SparkSession, sizes: Sequence[int], seed: int
    ) -> TopicModel:
        """Create untrained models with the given topic counts."""
        sizes = tuple(sorted(set(sizes)))
        topics = TopicParams(
            sizes, np.zeros(sum(sizes)), 1 / np.repeat(sizes, sizes), seed
        )
        return cls(create_local_dataframe(spark, [], TERMS_SCHEMA), topics)

    @classmethod
    def load(cls, folder: ResultStore) -> TopicModel | None:
        """Load the model from ``folder``, or return None if no complete model was saved."""
        if not folder.has("topics"):
            return None
        rows = sorted(
            folder.read("topics", StructType.fromDDL(_TOPICS_SCHEMA)).collect()
        )
        sizes = tuple(row.num_topics for row in rows if row.topic == 0)
        totals, prior = np.array([(row.total, row.prior) for row in rows]).T
        topics = TopicParams(
            sizes, totals, prior, **{name: rows[0][name] for name in _MODEL_FIELDS}
        )
        return cls(folder.read("terms", StructType.fromDDL(TERMS_SCHEMA)), topics)

    def save(self, folder: ResultStore) -> TopicModel:
        """Save the model with its vocabulary, and return the persisted copy."""
        topics = self.topics
        terms_df = folder.store("terms", self.terms)
        per_topic = zip(
            *(
                values.tolist()
                for values in (*topics.labels(), topics.totals, topics.prior)
            )
        )
        rows = [
            (*values, *(getattr(topics, name) for name in _MODEL_FIELDS))
            for values in per_topic
        ]
        folder.store(
            "topics", create_local_dataframe(folder.spark, rows, _TOPICS_SCHEMA)
        )
        return replace(self, terms=terms_df)

    def only(self, size: int) -> TopicModel:
        """Select the model with ``size`` topics."""
        topics = self.topics
        span = self.topics.spans()[size]
        terms_df = self.terms.withColumn(
            "counts", F.slice("counts", span.start + 1, size)
        )
        return TopicModel(
            terms_df,
            replace(
                topics,
                sizes=(size,),
                totals=topics.totals[span],
                prior=topics.prior[span],
            ),
        )

    def weights(self) -> DataFrame:
        """Return the topic-term matrix: ``weight`` and ``prior`` per ``num_topics``, ``topic`` and ``term``."""
        topics = self.topics
        per_topic = zip(
            range(len(topics.prior)),
            *(
                v.tolist()
                for v in (*topics.labels(), *topics.smoothing(), topics.prior)
            ),
        )
        schema = "place int, num_topics int, topic int, added double, total double, prior double"
        return (
            self.terms.select("term", F.posexplode("counts").alias("place", "count"))
            .join(
                F.broadcast(
                    create_local_dataframe(self.terms.sparkSession, per_topic, schema)
                ),
                "place",
            )
            .select(
                "num_topics",
                "topic",
                "term",
                F.expr("(count + added) / total").alias("weight"),
                "prior",
            )
        )

    def top_terms(self, n: int) -> DataFrame:
        """Return each topic's top ``n`` terms by weight, without exploding the full topic-term matrix."""
        topics = self.topics

        def select_batch_top_terms(batches):
            for batch in batches:
                batch = batch.sort_by("term")
                weights = topics.probabilities(batch["counts"])
                term_ids = np.argsort(-weights.T, axis=1, kind="stable")[:, :n]
                topic_indices, term_ids = (
                    np.repeat(np.arange(len(term_ids)), term_ids.shape[1]),
                    term_ids.ravel(),
                )
                labels = [label[topic_indices] for label in topics.labels()]
                columns = [
                    *labels,
                    batch["term"].take(term_ids),
                    weights[term_ids, topic_indices],
                ]
                yield pa.record_batch(
                    columns, ["num_topics", "topic", "term", "weight"]
                )

        candidates_df = self.terms.mapInArrow(
            select_batch_top_terms,
            "num_topics int, topic int, term string, weight double",
        )
        return top_terms(candidates_df, n, ["num_topics", "topic"])

    def mixtures(self, documents: DataFrame, key: str) -> DataFrame:
        """Replace ``tokens`` with ``mixture``, a single model's topic proportions; null if no term is in vocabulary."""
        topics = self.topics
        if len(topics.sizes) > 1:
            raise ValueError("Choose one topic count with only() first")
        passthrough_df = documents.drop("tokens")
        if topics.updates == 0:
            return passthrough_df.withColumn(
                "mixture", F.lit(None).cast("array<double>")
            )
        passthrough_cols = passthrough_df.columns

        def infer_mixtures(
            block: pa.Table, terms: pa.Array, counts: pa.Array
        ) -> pa.Table:
            bags = BagsOfWords.of(block["tokens"], terms.filter(counts.is_valid()))
            gamma = infer_document_topics(
                bags,
                topics.probabilities(counts.drop_null()),
                topics.prior,
                INFERENCE_TOLERANCE,
            )
            mixtures = from_matrix(gamma / gamma.sum(axis=1, keepdims=True))
            masked_indices = pa.array(np.arange(len(gamma)), mask=bags.lengths == 0)
            return block.select(passthrough_cols).append_column(
                "mixture", mixtures.take(masked_indices)
            )

        workload = documents.agg(F.sum(F.size("tokens") + 1)).first()[0] or 0
        schema = StructType(
            [*passthrough_df.schema, *StructType.fromDDL("mixture array<double>")]
        )
        return self.per_block(
            documents,
            key,
            choose_block_count(documents, workload),
            infer_mixtures,
            schema,
        )

    def per_block(
        self,
        documents: DataFrame,
        key: str,
        n_blocks: int,
        func: Callable,
        schema: StructType | str,
    ) -> DataFrame:
        """Call ``func(block, terms, counts)`` with each block's sorted terms and their counts (null for unseen terms).

        A model within ``MAX_BROADCAST_BYTES`` is broadcast. A larger one is joined on term, so that each block
        receives only the rows it needs.
        """
        block_id = assign_block(key, n_blocks)

        def group_by_block(df: DataFrame) -> GroupedData:
            return repartition_by_group(df, "_block", n_blocks).groupBy("_block")

        def process_block(block: pa.Table, model_terms: pa.Table) -> pa.Table:
            terms = pc.list_flatten(block["tokens"]).unique().sort()
            term_ids = pc.index_in(terms, model_terms["term"].combine_chunks())
            return func(
                block, terms, model_terms["counts"].take(term_ids).combine_chunks()
            )

        blocks = group_by_block(documents.withColumn("_block", block_id))
        if self.topics.n_bytes <= MAX_BROADCAST_BYTES:
            broadcast_terms = documents.sparkSession.sparkContext.broadcast(
                self.terms.toArrow().combine_chunks()
            )
            return blocks.applyInArrow(
                lambda block: process_block(block, broadcast_terms.value), schema
            )
        block_terms_df = explode_terms(
            documents, "tokens", block_id.alias("_block")
        ).distinct()
        return blocks.cogroup(
            group_by_block(block_terms_df.join(self.terms, "term"))
        ).applyInArrow(process_block, schema)


def assign_block(key: str, n_blocks: int) -> Column:
    """Assign each document to a block by hashing its key."""
    return F.pmod(F.xxhash64(key), n_blocks).cast("int")


def choose_block_count(documents: DataFrame, workload: int) -> int:
    """Choose enough blocks to saturate the cluster and bound block size. ``workload`` counts documents plus tokens."""
    return max(
        1,
        min(get_parallelism(documents), workload // MIN_BLOCK_TOKENS),
        math.ceil(workload / MAX_BLOCK_TOKENS),
    )
