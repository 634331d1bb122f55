"""Topic model training with online variational inference (Hoffman et al., 2010).

MLlib's LDA keeps the dense topic-term matrix in one process, samples its batches with replacement and
cannot resume training a saved model. Here each block of documents emits the expected counts of its own terms, and
Spark aggregates them by term into the next model table. As a result, the vocabulary needs no pruning, every document
is read exactly once, and later documents can add new terms.

Regardless of corpus size, there is one update per *mini-batch* (``chunk``) of about 2,000 documents. The mini-batches
of a *round* (``wave``) are distributed across *workers* (``lane``). Each worker updates its own copy of the model
sequentially, and at the end of the round the copies are averaged and checkpointed. Each round is half the size of all
previous rounds combined, so workers synchronize often early in training, and the number of rounds grows
logarithmically with the corpus.

If a worker cannot hold all its mini-batches in memory, it runs in several *stages* (``leg``). A stage reads and writes
only the terms of its own documents, and passes each directly to the next stage that needs it. Staging does not affect
the resulting counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.functions.arrays import from_matrix, to_matrix
from wardlens.models.topic_lane import (
    TopicWorker,
    update_prior,
    compute_decay_factors,
    initialize_counts,
)
from wardlens.models.topics import (
    TERMS_SCHEMA,
    TopicModel,
    TopicParams,
    choose_block_count,
    assign_block,
)
from wardlens.operators.partitioning import repartition_by_group
from wardlens.operators.terms import explode_terms
from wardlens.sources.files import temporary_folder
from wardlens.sources.incremental import AppendTable
from wardlens.sources.results import ResultStore, work_table

DOCUMENTS_PER_UPDATE = 2000
# Approximate tokens per stage, which holds its documents and their term counts in memory (at least one mini-batch).
LANE_TOKENS = 8_000_000
LEARNING_DECAY = 0.5

# Fraction of the initial noise retained after the first update, so that unused topics stay distinct.
_INITIAL_COUNTS_RETENTION = 0.01
# Rows with a null term hold aggregates: topic totals, number of terms, term bytes, then the prior statistics.
_ROWS_SCHEMA = f"{TERMS_SCHEMA}, sums array<double>"


@dataclass(frozen=True)
class Corpus:
    """Persisted documents, randomly assigned to the training rounds of one pass."""

    documents: DataFrame
    key: str
    n_documents: int
    seed: int

    @classmethod
    def of(
        cls, documents: DataFrame, key: str, seed: int, n_earlier: int = 0
    ) -> Corpus:
        """Materialize the tokens once, partitioned by round, for a model already trained on ``n_earlier`` documents."""
        n_documents = documents.count()
        n_batches = max(1, math.ceil(n_documents / DOCUMENTS_PER_UPDATE))
        round_starts = F.lit(wave_starts(n_batches, n_earlier // DOCUMENTS_PER_UPDATE))
        batch_id = F.pmod(F.xxhash64(F.lit(seed), key), n_batches)
        round_id = F.size(F.filter(round_starts, lambda start: start <= batch_id))
        assigned_df = documents.withColumns(
            {"n_tokens": F.size("tokens"), "chunk": batch_id, "wave": round_id}
        )
        return cls(work_table(assigned_df, ["wave"]), key, n_documents, seed)

    def fit(
        self, sizes: Sequence[int], passes: int = 1, progress: ResultStore | None = None
    ) -> TopicModel:
        """Fit one model per topic count in a single run. Each pass reads every document once."""
        return self.teach(
            TopicModel.untrained(self.documents.sparkSession, sizes, self.seed),
            passes,
            progress,
        )

    def teach(
        self, model: TopicModel, passes: int = 1, progress: ResultStore | None = None
    ) -> TopicModel:
        """Train ``model`` incrementally, so that it reflects both this corpus and its earlier training data.

        The model is checkpointed to ``progress`` after each round, and an interrupted fit resumes from the latest one.
        """
        progress = progress or ResultStore.open(self.documents.sparkSession, None)
        n_batches = F.max("chunk") - F.min("chunk") + 1
        round_stats = sorted(
            self.documents.groupBy("wave")
            .agg(n_batches, F.count("*"), F.sum("n_tokens"))
            .collect()
        )
        corpus_size = model.topics.n_documents + self.n_documents
        for round_id, n_batches, n_documents, n_tokens in round_stats * passes:
            model = replace(
                model,
                topics=replace(
                    model.topics, n_documents=model.topics.n_documents + n_documents
                ),
            )
            if n_tokens:
                wave = TrainingRound.plan(
                    model.topics.updates, n_batches, n_documents, n_tokens, corpus_size
                )
                model = _run_round(
                    model,
                    self.documents.where(F.col("wave") == round_id),
                    self.key,
                    wave,
                    progress,
                )
        return model


@dataclass(frozen=True)
class TrainingRound:
    """A round's plan: workers move toward ``scale`` times each mini-batch's expected counts at learning ``rates``."""

    n_lanes: int
    rates: tuple[float, ...]
    scale: float
    load: int

    @classmethod
    def plan(
        cls,
        previous_updates: int,
        n_batches: int,
        n_documents: int,
        n_tokens: int,
        corpus_size: int,
    ) -> TrainingRound:
        """Plan about as many workers as updates per worker. Very small batches get proportionally lower rates."""
        workload = n_documents + n_tokens
        n_steps = min(math.ceil(math.sqrt(n_batches)), previous_updates) or 1
        n_workers = math.ceil(n_batches / n_steps)
        weight = (
            min(1.0, 2 * n_documents / min(DOCUMENTS_PER_UPDATE, corpus_size))
            if previous_updates
            else 1.0
        )
        rates = tuple(
            weight * (1 + previous_updates + step) ** -LEARNING_DECAY
            for step in range(n_steps)
        )
        return cls(
            n_workers, rates, corpus_size * n_workers * n_steps / n_documents, workload
        )

    @property
    def leg_depth(self) -> int:
        """The number of mini-batches a worker can hold in memory in one stage."""
        return max(1, LANE_TOKENS * self.n_lanes * len(self.rates) // self.load)


def wave_starts(n_batches: int, n_earlier: int = 0) -> list[int]:
    """Return the index of the first mini-batch of each round."""
    starts = [0]
    while (
        next_start := starts[-1] + max(1, (n_earlier + starts[-1]) // 2)
    ) < n_batches:
        starts.append(next_start)
    return starts


def _run_round(
    model: TopicModel,
    documents: DataFrame,
    key: str,
    wave: TrainingRound,
    progress: ResultStore,
) -> TopicModel:
    topics = model.topics
    n_steps = len(wave.rates)
    n_topics = len(model.topics.prior)
    checkpoint_name = f"update_{topics.updates + n_steps}"
    if not progress.has(checkpoint_name):
        documents = documents.select(
            key,
            "tokens",
            F.pmod(F.xxhash64(key, F.lit(n_steps)), n_steps).alias("step"),
        )
        with temporary_folder(progress.spark) as folder:
            deltas_df = _run_lanes(
                model, documents, key, wave, ResultStore(progress.spark, folder)
            )
            progress.store(
                checkpoint_name, _average_worker_counts(model, deltas_df, wave)
            )
    merged_df = progress.read(checkpoint_name, StructType.fromDDL(_ROWS_SCHEMA))
    sums_df = (
        merged_df.select(F.posexplode("sums"))
        .groupBy("pos")
        .agg(F.sum("col").alias("total"))
    )
    totals, vocab_stats, prior_stats = np.split(
        sums_df.toArrow().sort_by("pos")["total"].to_numpy(), [n_topics, n_topics + 2]
    )
    prior = update_prior(
        topics.prior, wave.rates, prior_stats.reshape(n_steps, 2, n_topics)
    )
    # Round to single precision to mask differences caused by summation order.
    totals, prior = np.float32([totals, prior]).astype(float)
    counters = {
        "n_terms": int(vocab_stats[0]),
        "term_bytes": int(vocab_stats[1]),
        "updates": topics.updates + n_steps,
    }
    return TopicModel(
        merged_df.dropna(subset="term").drop("sums"),
        replace(topics, totals=totals, prior=prior, **counters),
    )


def _run_lanes(
    model: TopicModel,
    documents: DataFrame,
    key: str,
    wave: TrainingRound,
    folder: ResultStore,
) -> DataFrame:
    """Run the round's workers and return their term count deltas and prior statistics."""
    topics, n_steps = model.topics, len(wave.rates)
    if n_steps > wave.leg_depth:
        return _run_stages(
            model,
            documents.withColumn("lane", assign_block(key, wave.n_lanes)),
            wave,
            folder,
        )

    def run_worker(block: pa.Table, terms: pa.Array, counts: pa.Array) -> pa.Table:
        return _train_block(
            TopicWorker(topics, wave.rates, wave.scale, terms, counts),
            block,
            is_last=True,
        )

    # With one update per worker, averaging the workers reduces to a sum over documents, so any partitioning works.
    n_blocks = wave.n_lanes if n_steps > 1 else choose_block_count(documents, wave.load)
    return model.per_block(documents, key, n_blocks, run_worker, _ROWS_SCHEMA)


def _run_stages(
    model: TopicModel, documents: DataFrame, wave: TrainingRound, folder: ResultStore
) -> DataFrame:
    """Run workers in stages, joining the model table once. ``next_leg`` is the worker's next stage that uses a term."""
    topics = model.topics
    n_stages = math.ceil(len(wave.rates) / wave.leg_depth)
    stage = F.floor(F.col("step") / wave.leg_depth).cast("int").alias("leg")
    documents = folder.store(
        "documents", documents.select("lane", "step", "tokens", stage), ["leg"]
    )
    next_stage = F.lead("leg", default=n_stages).over(
        Window.partitionBy("term", "lane").orderBy("leg")
    )
    term_usage_df = (
        explode_terms(documents, "tokens", "lane", "leg")
        .distinct()
        .withColumn("next_leg", next_stage)
    )
    term_usage_df = folder.store(
        "uses", term_usage_df.join(model.terms, "term", "left"), ["leg"]
    )
    state_table = AppendTable(
        folder.folder("legs"),
        StructType.fromDDL(f"{_ROWS_SCHEMA}, lane int, next_leg int"),
    )

    def run_stage(
        stage_id: int, key: tuple, block: pa.Table, state: pa.Table
    ) -> pa.Table:
        stage_terms = state.filter(state["leg"].is_valid()).sort_by("term")
        worker = _restore_worker(
            topics, wave, stage_terms, state.filter(state["leg"].is_null())
        )
        rows = _train_block(worker, block, is_last=stage_id + 1 == n_stages)
        next_stages = np.append(stage_terms["next_leg"], np.int32(stage_id + 1))
        return rows.append_column("lane", pa.repeat(key[0], len(rows))).append_column(
            "next_leg", [next_stages]
        )

    for stage_id in range(n_stages):
        pending_df = state_table.read().where(F.col("next_leg") == stage_id)
        state = term_usage_df.where(F.col("leg") == stage_id).unionByName(
            pending_df, allowMissingColumns=True
        )
        input_dfs = documents.where(F.col("leg") == stage_id), state
        blocks, state = (
            repartition_by_group(df, "lane", wave.n_lanes).groupBy("lane")
            for df in input_dfs
        )
        output_df = blocks.cogroup(state).applyInArrow(
            partial(run_stage, stage_id), state_table.schema
        )
        # Sort by next_leg to enable data skipping when later stages filter on it.
        state_table.append(stage_id, output_df.sortWithinPartitions("next_leg"))
    return (
        state_table.read().where(F.col("next_leg") == n_stages).drop("lane", "next_leg")
    )


def _restore_worker(
    topics: TopicParams,
    wave: TrainingRound,
    stage_terms: pa.Table,
    saved_state: pa.Table,
) -> TopicWorker:
    terms = stage_terms["term"].combine_chunks()
    stats = pc.list_flatten(saved_state["sums"]).to_numpy()
    deltas = to_matrix(
        saved_state["counts"].take(
            pc.index_in(terms, saved_state["term"].combine_chunks())
        ),
        len(topics.prior),
    )
    return TopicWorker(
        topics,
        wave.rates,
        wave.scale,
        terms,
        stage_terms["counts"],
        deltas,
        stats.copy() if len(stats) else None,
    )


def _train_block(worker: TopicWorker, block: pa.Table, is_last: bool) -> pa.Table:
    """Apply a block's updates. The last row holds state for the next stage, or only prior statistics if ``is_last``."""
    steps = block["step"].to_numpy()
    for step in np.unique(steps).tolist():
        worker.update(step, block["tokens"].filter(steps == step))
    sums = (
        np.append(np.zeros(len(worker.gained) + 2), worker.evidence)
        if is_last
        else worker.notes
    )
    return pa.Table.from_batches(
        [_build_term_rows(worker.terms, worker.learned), _build_sums_row(sums)]
    )


def _average_worker_counts(
    model: TopicModel, deltas_df: DataFrame, wave: TrainingRound
) -> DataFrame:
    topics = model.topics
    previous_df = model.terms.withColumn(
        "factor", F.lit(compute_decay_factors(wave.rates)[0])
    )
    return (
        deltas_df.withColumn("factor", F.lit(1 / wave.n_lanes))
        .unionByName(previous_df, allowMissingColumns=True)
        .repartition("term", F.hash("sums"))
        .sortWithinPartitions("term")
        .mapInArrow(lambda batches: _merge_term_counts(topics, batches), _ROWS_SCHEMA)
    )


def _merge_term_counts(
    topics: TopicParams, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum ``counts * factor`` per term over rows sorted by term. Spark SQL has no element-wise array sum."""
    n_topics = len(topics.prior)
    terms, counts, sums = (
        np.zeros(0, object),
        np.zeros((0, n_topics)),
        np.zeros(n_topics + 2),
    )

    def finalize_terms(terms: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        if topics.updates == 0:
            counts = counts + _INITIAL_COUNTS_RETENTION * initialize_counts(
                topics, terms
            )
        sums[:] += np.append(
            counts.sum(axis=0), [len(terms), len("".join(terms).encode())]
        )
        return _build_term_rows(terms, counts)

    for batch in batches:
        yield batch.filter(batch["term"].is_null()).drop_columns("factor")
        if len(batch := batch.filter(batch["term"].is_valid())):
            terms = np.concatenate(
                [terms, batch["term"].to_numpy(zero_copy_only=False)]
            )
            counts = np.vstack(
                [
                    counts,
                    to_matrix(batch["counts"], n_topics)
                    * batch["factor"].to_numpy()[:, None],
                ]
            )
            starts = np.flatnonzero(np.append(True, terms[1:] != terms[:-1]))
            terms, counts = terms[starts], np.add.reduceat(counts, starts)
            # Buffer the last term, since its rows may continue in the next batch.
            yield finalize_terms(terms[:-1], counts[:-1])
            terms, counts = terms[-1:], counts[-1:]
    yield finalize_terms(terms, counts)
    yield _build_sums_row(sums)


def _build_term_rows(terms: Sequence[str], counts: np.ndarray) -> pa.RecordBatch:
    null_sums = pa.nulls(len(terms), pa.list_(pa.float64()))
    columns = [
        pa.array(terms, pa.string()),
        from_matrix(counts.astype(np.float32, copy=False)),
        null_sums,
    ]
    return pa.record_batch(columns, ["term", "counts", "sums"])


def _build_sums_row(sums: np.ndarray) -> pa.RecordBatch:
    columns = [
        pa.nulls(1, pa.string()),
        pa.nulls(1, pa.list_(pa.float32())),
        from_matrix(sums[None]),
    ]
    return pa.record_batch(columns, ["term", "counts", "sums"])
