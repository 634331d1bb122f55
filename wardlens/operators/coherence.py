"""UMass coherence: how often a topic's top terms co-occur in a document (Mimno et al., 2011)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.arrays import find_tokens
from wardlens.session import checkpoint, create_local_dataframe

EPSILON = 1e-12
TOPICS_PER_PASS = 2000


def umass_coherence(
    top_terms_df: DataFrame, topic_cols: Sequence[str], documents: DataFrame
) -> DataFrame:
    """Return ``top_terms``, ``n_pairs``, ``n_unmet`` and ``coherence`` for each topic with at least two top terms.

    ``top_terms_df`` holds a few ``term`` rows per topic, with their ``rank``; ``documents`` has a ``tokens`` column.
    Coherence is the mean of ``ln((D(a, b) / N + EPSILON) / (D(a) / N))`` over all pairs in which ``a`` ranks
    above ``b``, where ``D`` is the document frequency. Pairs that never co-occur (``n_unmet``) count toward the mean.

    Term lists are sent to the executors, about ``TOPICS_PER_PASS`` at a time, so only counts are shuffled.
    """
    ranked_terms = F.sort_array(F.collect_list(F.struct("rank", "term")))["term"]
    term_lists_df = checkpoint(
        top_terms_df.groupBy(*topic_cols).agg(ranked_terms.alias("top_terms"))
    )
    n_passes = 1 + term_lists_df.count() // TOPICS_PER_PASS
    bucket_dfs = [
        term_lists_df.where(F.pmod(F.xxhash64(*topic_cols), n_passes) == bucket)
        for bucket in range(n_passes)
    ]
    return reduce(
        DataFrame.union,
        (_score_topics(bucket_df, documents) for bucket_df in bucket_dfs),
    )


def with_model_coherence(topics_df: DataFrame, model_cols: Sequence[str]) -> DataFrame:
    """Add ``model_coherence``, the unweighted mean coherence per ``model_cols`` group, or overall if none are given."""
    topics_df = checkpoint(topics_df)
    means_df = topics_df.groupBy(*model_cols).agg(
        F.avg("coherence").alias("model_coherence")
    )
    return (
        topics_df.join(means_df, list(model_cols))
        if model_cols
        else topics_df.withColumn("model_coherence", means_df.scalar())
    )


def _score_topics(term_lists_df: DataFrame, documents: DataFrame) -> DataFrame:
    topics = term_lists_df.collect()
    term_to_id = {
        term: i
        for i, term in enumerate({term for topic in topics for term in topic.top_terms})
    }
    pairs = [
        (i, term_to_id[a], term_to_id[b])
        for i, topic in enumerate(topics)
        for a, b in combinations(topic.top_terms, 2)
    ]
    topic_ids, first_ids, second_ids = np.array(pairs, np.int64).reshape(-1, 3).T
    terms = pa.array(list(term_to_id), pa.string())

    def count_pairs(batches):
        """Count co-occurrences with a document bitset per term, to avoid enumerating each document's pairs."""
        n_documents = 0
        doc_freq = np.zeros(len(terms), np.int64)
        n_both = np.zeros(len(topic_ids), np.int64)
        for batch in batches:
            doc_ids, term_ids = find_tokens(batch["tokens"], terms)
            bitsets = np.zeros((len(batch) // 64 + 1, len(terms)), np.uint64)
            np.bitwise_or.at(
                bitsets,
                (doc_ids // 64, term_ids),
                np.uint64(1) << (doc_ids % 64).astype(np.uint64),
            )
            n_documents += len(batch)
            for bits in bitsets:
                doc_freq += np.bitwise_count(bits)
                n_both += np.bitwise_count(bits[first_ids] & bits[second_ids])
        columns = [
            topic_ids,
            np.arange(len(topic_ids)),
            np.full(len(topic_ids), n_documents),
            doc_freq[first_ids],
            n_both,
        ]
        yield pa.record_batch(columns, ["_topic", "pair", "n", "n_first", "n_both"])

    scores_df = (
        documents.select("tokens")
        .mapInArrow(
            count_pairs, "_topic long, pair long, n long, n_first long, n_both long"
        )
        .groupBy("_topic", "pair")
        .agg(*(F.sum(name).alias(name) for name in ("n", "n_first", "n_both")))
        .groupBy("_topic")
        .agg(
            F.count("*").cast("int").alias("n_pairs"),
            F.count_if(F.col("n_both") == 0).cast("int").alias("n_unmet"),
            F.avg(
                F.log(F.try_divide(F.col("n_both") + EPSILON * F.col("n"), "n_first"))
            ).alias("coherence"),
        )
    )
    schema = term_lists_df.withColumn("_topic", F.lit(0).cast("long")).schema
    topics_df = create_local_dataframe(
        term_lists_df.sparkSession,
        [(*topic, i) for i, topic in enumerate(topics)],
        schema,
    )
    return topics_df.join(scores_df, "_topic").drop("_topic")
