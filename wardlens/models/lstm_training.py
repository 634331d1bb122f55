"""Data-parallel training of multiple recurrent networks at once, using the same algorithm at every data size.

Each network's series are hash-partitioned into two or more shards. In each epoch, every shard starts from the same
weights and runs one pass of Adam over its series in fixed-size batches. The shards' weights and Adam moments are then
averaged, weighted by series count (McMahan et al., 2017). Both the shard count and the steps per shard grow with the
square root of the data size. The result depends on the data and the schedule, not on partitioning or segmentation.

Gradients are backpropagated through entire series, but no task ever holds a full series in memory. Spark sorts each
shard's segments into processing order: a forward pass over the earlier segments of long series, which keeps only the
boundary states, followed by a backward pass over all segments. Long and short series therefore share batches and
Adam steps, and an epoch is a single pass over the shards regardless of series length.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.models import lstm_cell
from wardlens.models.lstm import STATE_SIZE, STATE_TOLERANCE, Network, split_by_network
from wardlens.operators.partitioning import repartition_by_group
from wardlens.sources.results import ResultStore

# N series are split into 2 + sqrt(N / SHARDING_SERIES) shards.
SHARDING_SERIES = 8000
# Series are bucketed by length within windows of this many batches.
WINDOW_BATCHES = 32

# Adam's decay rates for the two moments, and the epsilon that prevents division by zero.
_ADAM_BETAS = (0.9, 0.999)
_ADAM_EPSILON = 1e-7
_MAX_GRADIENT_NORM = 5.0
_STATE_COLUMNS = ("weight", "moment", "squared_moment", "steps")


@dataclass(frozen=True)
class TrainingSchedule:
    """Training hyperparameters. The learning rate decays linearly to zero over all epochs."""

    epochs: int = 5
    batch_size: int = 32
    learning_rate: float = 0.01
    seed: int = 0


class Segment(NamedTuple):
    """A segment of standardised readings in batch number ``step``.

    ``turn`` is the processing order: segment n runs its forward pass at -n and its backward pass at n.
    """

    shard: int
    step: int
    turn: int
    key: object
    label: int
    inputs: np.ndarray


@dataclass(frozen=True)
class Shard:
    """Training state of one shard during an epoch. ``state`` has a row for each of ``_STATE_COLUMNS``."""

    name: str
    scale: tuple[float, float]
    n_series: int
    schedule: TrainingSchedule
    epoch: int
    state: np.ndarray
    n_done: int = 0

    @property
    def network(self) -> Network:
        """The network with the shard's current weights."""
        return Network(self.state[0], *self.scale)

    def step(self, summed_gradient: np.ndarray, n_series: int) -> Shard:
        """Apply one Adam update. Every series has equal weight, even in a partial batch.

        The gradient is rounded to float32 because its low-order digits depend on the segmentation, and training would
        amplify those differences.
        """
        schedule = self.schedule
        state = np.array(self.state, order="C")
        weights, moment, squared_moment, steps = state
        gradient = summed_gradient.astype(np.float32) / schedule.batch_size
        gradient /= max(1.0, float(np.linalg.norm(gradient)) / _MAX_GRADIENT_NORM)
        steps += 1
        moment += (1 - _ADAM_BETAS[0]) * (gradient - moment)
        squared_moment += (1 - _ADAM_BETAS[1]) * (gradient**2 - squared_moment)
        bias_correction = [1 - beta ** float(steps[0]) for beta in _ADAM_BETAS]
        lr = schedule.learning_rate * (
            1 - (self.epoch - 1 + self.n_done / self.n_series) / schedule.epochs
        )
        weights -= (
            lr
            * (moment / bias_correction[0])
            / (np.sqrt(squared_moment / bias_correction[1]) + _ADAM_EPSILON)
        )
        return replace(self, state=state, n_done=self.n_done + n_series)


def fit_networks(
    segments: DataFrame,
    name: str,
    key: str,
    label: str,
    scales: Mapping[str, tuple[float, float]],
    checkpoints: ResultStore | None = None,
    schedule: TrainingSchedule = TrainingSchedule(),
) -> list[dict[str, Network]]:
    """Train one network for each value of the ``name`` column that has series.

    Returns the networks after each epoch, starting at epoch 0 (untrained). ``scales`` gives each network's input mean
    and standard deviation. If ``checkpoints`` is given, the training state is saved there after every epoch, and
    training resumes after the last saved epoch.
    """
    aliased_cols = [
        F.col(old).alias(new)
        for old, new in zip((name, key, label), ("network", "key", "label"))
    ]
    segments = segments.where(F.col(name).isin(list(scales))).select(
        *aliased_cols, "segment", "n_readings", "readings"
    )
    sizes = sorted(segments.where("segment = 0").groupBy("network").count().collect())
    if not sizes:
        return [{} for _ in range(schedule.epochs + 1)]
    shard_id, n_shards = _assign_shards(dict(sizes))
    sharded_df = repartition_by_group(
        segments.withColumn("shard", shard_id), "shard", n_shards
    ).persist()

    initial_state = np.zeros((len(_STATE_COLUMNS), lstm_cell.N_WEIGHTS), np.float32)
    initial_state[0] = lstm_cell.initialize_weights(schedule.seed)
    history = [{network: initial_state for network, _ in sizes}]

    def run_epoch(epoch: int) -> DataFrame:
        shards = {
            i: Shard(net, scales[net], n, schedule, epoch, history[-1][net])
            for i, net, n in shard_sizes
        }
        shard_states = _train_shards(
            sort_into_batches(sharded_df, schedule, epoch), shards
        )
        return _average_shard_states(shard_states).withColumnRenamed("network", name)

    try:
        shard_sizes = (
            sharded_df.groupBy("shard", "network")
            .agg(F.count_if(F.col("segment") == 0))
            .collect()
        )
        for epoch in range(1, schedule.epochs + 1):
            state_df = (
                run_epoch(epoch)
                if checkpoints is None
                else checkpoints.table(f"epoch_{epoch}", partial(run_epoch, epoch))
            )
            groups = (
                state_df.toArrow().to_pandas().sort_values("position").groupby(name)
            )
            history.append(
                {
                    network: rows[list(_STATE_COLUMNS)].to_numpy().T.copy()
                    for network, rows in groups
                }
            )
    finally:
        sharded_df.unpersist()
    return [
        {
            network: Network(state[0], *scales[network])
            for network, state in states.items()
        }
        for states in history
    ]


def shard_count(n_series: int) -> int:
    """Return the number of shards used to train a network on ``n_series`` series."""
    return 2 + math.isqrt(n_series // SHARDING_SERIES)


def sort_into_batches(
    segments: DataFrame, schedule: TrainingSchedule, epoch: int
) -> DataFrame:
    """Add the ``step`` and ``turn`` columns of ``Segment`` and sort each shard by them within its partition.

    Series of similar length are batched together, since the longest determines the batch's cost. Batch order is random.
    """

    def seeded_hash(salt: str, column: str) -> Column:
        return F.xxhash64(column, F.lit(f"{salt} {schedule.seed} {epoch}"))

    def bucket_by_rank(partition_cols: list[str], order: Column, size: int) -> Column:
        return F.floor(
            (
                F.dense_rank().over(
                    Window.partitionBy(partition_cols).orderBy(order, "key")
                )
                - 1
            )
            / size
        )

    window_id = bucket_by_rank(
        ["shard"], seeded_hash("order", "key"), WINDOW_BATCHES * schedule.batch_size
    )
    jittered_length = F.col("n_readings") * (
        1 + F.pmod(seeded_hash("blur", "key"), 1000) / 2000
    )
    batch_id = bucket_by_rank(["shard", "window"], jittered_length, schedule.batch_size)
    return (
        segments.withColumn("window", window_id)
        .withColumn("step", F.col("window") * WINDOW_BATCHES + batch_id)
        .withColumn("turn", F.expr("explode(array_distinct(array(-segment, segment)))"))
        .sortWithinPartitions(
            "shard", "window", seeded_hash("batches", "step"), "step", "turn", "key"
        )
    )


def compute_batch_gradient(
    weights: np.ndarray, segments: Iterable[Segment]
) -> tuple[np.ndarray, int]:
    """Return the gradient of a batch's summed cross-entropy and the number of series in the batch.

    ``segments`` must be sorted by ``turn``. Each segment backpropagates the gradient of its initial state to the
    preceding segment, stopping early once that gradient falls below rounding error.
    """
    gradient = np.zeros_like(weights)
    n_series = 0
    zero_state = np.zeros(STATE_SIZE, weights.dtype)
    boundary_states, boundary_grads = {}, {}
    for turn, turn_segments in itertools.groupby(segments, attrgetter("turn")):
        *_, keys, labels, series = zip(*turn_segments)
        initial_states = np.array(
            [boundary_states.get((key, abs(turn)), zero_state) for key in keys]
        )
        if turn < 0:
            final_states = lstm_cell.compute_final_states(
                weights, series, initial_states
            )
            boundary_states.update(
                ((key, -turn - 1), state) for key, state in zip(keys, final_states)
            )
            continue
        if turn == 0:
            d_weights, d_initial = lstm_cell.compute_loss_gradients(
                weights, series, np.array(labels), initial_states
            )
            n_series = len(keys)
        elif (
            np.abs(d_final := np.array([boundary_grads[key] for key in keys])).max()
            > STATE_TOLERANCE
        ):
            d_weights, d_initial = lstm_cell.compute_chained_gradients(
                weights, series, d_final, initial_states
            )
        else:
            break
        gradient += d_weights
        boundary_grads.update(zip(keys, d_initial))
    return gradient, n_series


def _assign_shards(sizes: Mapping[str, int]) -> tuple[Column, int]:
    """Return a column that hashes each series to one of its network's shards, and the total shard count.

    Shard ids are consecutive across all networks.
    """
    shard_id, offset = F.lit(None), 0
    for network, count in zip(sizes, map(shard_count, sizes.values())):
        shard_id = F.when(
            F.col("network") == network, offset + F.pmod(F.xxhash64("key"), count)
        ).otherwise(shard_id)
        offset += count
    return shard_id.cast("int"), offset


def _train_shards(sorted_segments: DataFrame, shards: dict[int, Shard]) -> DataFrame:
    """Train each shard for one epoch and return its final state, with one row per weight."""
    metadata_cols = Segment._fields[:-1]

    def iter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Segment]:
        for shard, rows in split_by_network(batches, shards, "shard"):
            columns = (
                rows[name].to_numpy(zero_copy_only=False).tolist()
                for name in metadata_cols
            )
            yield from map(Segment, *columns, shard.network.inputs(rows["readings"]))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard_segments in itertools.groupby(
            iter_segments(batches), attrgetter("shard")
        ):
            shard = shards[shard_id]
            for _, batch in itertools.groupby(shard_segments, attrgetter("step")):
                shard = shard.step(
                    *compute_batch_gradient(shard.state[0].astype(float), batch)
                )
            yield pa.record_batch(
                {
                    "network": pa.repeat(shard.name, lstm_cell.N_WEIGHTS),
                    "position": np.arange(lstm_cell.N_WEIGHTS),
                    "n_series": np.full(lstm_cell.N_WEIGHTS, shard.n_series),
                    **dict(zip(_STATE_COLUMNS, shard.state)),
                }
            )

    schema = "network string, position long, n_series long, " + ", ".join(
        f"{c} float" for c in _STATE_COLUMNS
    )
    return sorted_segments.select(*metadata_cols, "readings").mapInArrow(
        train_partition, schema
    )


def _average_shard_states(shard_states: DataFrame) -> DataFrame:
    """Average the shard states, weighted by series count. Casting to float masks differences from summation order."""
    n_series = F.col("n_series").cast("double")
    means = [
        (F.sum(F.col(c) * n_series) / F.sum(n_series)).cast("float").alias(c)
        for c in _STATE_COLUMNS
    ]
    return shard_states.groupBy("network", "position").agg(*means)
