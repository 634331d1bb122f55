"""Store and load LSTM networks, and use them to score series of any length.

Series are passed as ``series_segments``, with a column naming the network to use for each. A series starts from
the zero state, or from the ``state`` of its first segment if that column is present.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.functions.arrays import from_matrix, to_matrix, to_ragged
from wardlens.functions.numeric import sigmoid
from wardlens.models import lstm_cell
from wardlens.operators.ordering import top_n_per_group
from wardlens.operators.partitioning import get_parallelism
from wardlens.sources.results import work_table

# A network is stored as its weight tensors, followed by the mean and standard deviation that standardise its input.
STORED_TENSOR_SIZES = {**lstm_cell.TENSOR_SIZES, "mean": 1, "deviation": 1}
STATE_SIZE = 2 * lstm_cell.UNITS
STATE_TOLERANCE = 1e-12
MAX_NETWORKS = 256

_TENSOR_NAMES = np.repeat(list(STORED_TENSOR_SIZES), list(STORED_TENSOR_SIZES.values()))
_POSITIONS = np.concatenate(
    [np.arange(size, dtype=np.int32) for size in STORED_TENSOR_SIZES.values()]
)


@dataclass(frozen=True)
class Network:
    """LSTM weights and input standardisation parameters. If ``deviation`` is 0, every input is mapped to 0."""

    weights: np.ndarray
    mean: float
    deviation: float

    def inputs(self, readings) -> list[np.ndarray]:
        """Standardise an Arrow column of raw series."""
        return to_ragged(
            readings, self.mean, 1 / self.deviation if self.deviation else 0.0
        )


def networks_to_table(
    spark: SparkSession, networks: Mapping[str, Network], name: str
) -> DataFrame:
    """Serialise networks to one row (``name``, ``tensor``, ``position``, ``value``) per parameter."""
    values = [
        np.append(n.weights.astype(float), [n.mean, n.deviation])
        for n in networks.values()
    ]
    return spark.createDataFrame(
        pa.table(
            {
                name: pa.array(
                    np.repeat(list(networks), len(_POSITIONS)).tolist(), pa.string()
                ),
                "tensor": np.tile(_TENSOR_NAMES, len(networks)),
                "position": np.tile(_POSITIONS, len(networks)),
                "value": np.ravel(values),
            }
        )
    )


def networks_from_table(table: DataFrame, name: str) -> dict[str, Network]:
    """Load stored networks, raising if any weight is missing, duplicated or non-finite."""
    max_rows = MAX_NETWORKS * len(_POSITIONS)
    rows = (
        table.select(name, "tensor", "position", "value")
        .limit(max_rows + 1)
        .toArrow()
        .to_pandas()
    )
    if len(rows) > max_rows:
        raise ValueError(f"A table may hold at most {MAX_NETWORKS} networks")
    networks = {}
    for network_name, network_rows in rows.groupby(name):
        value_lookup = dict(
            zip(
                zip(network_rows["tensor"], network_rows["position"]),
                network_rows["value"],
            )
        )
        values = np.array(
            [value_lookup.get(key, np.nan) for key in zip(_TENSOR_NAMES, _POSITIONS)]
        )
        if len(network_rows) != len(values) or not np.isfinite(values).all():
            raise ValueError(
                f"Network {network_name} must have exactly one finite value for each weight"
            )
        networks[network_name] = Network(values[:-2], *values[-2:].tolist())
    return networks


def score_series(
    segments: DataFrame,
    networks: Mapping[str, Network],
    name: str,
    key: str,
    keep_state: bool = False,
) -> DataFrame:
    """Return one row per series that has a network, with its ``margin`` (log-odds) and ``probability``.

    If ``keep_state`` is set, also return the final ``state`` so that scoring can resume with later readings.
    """
    segments = segments.where(F.col(name).isin(list(networks)))
    last_segments = _with_start_states(segments, networks, name, key).where(
        "segment = 0"
    )
    return _run(last_segments, networks, name, keep_state).withColumn(
        "probability", sigmoid(F.col("margin"))
    )


def split_by_network(
    batches: Iterable[pa.RecordBatch], networks: Mapping, name: str
) -> Iterator[tuple]:
    """Split each batch by network and yield (``networks`` entry, rows) pairs, preserving row order."""
    for batch in batches:
        for network_name in batch[name].unique():
            yield networks[network_name.as_py()], batch.filter(
                pc.equal(batch[name], network_name)
            )


def _with_start_states(
    segments: DataFrame, networks: Mapping, name: str, key: str
) -> DataFrame:
    """Set each segment's start ``state`` to the state after all earlier readings. Null means the zero state.

    Uses fixed-point iteration: the segments of a long series run in parallel, initially from a zero state, and each
    propagates its end state to the next. Segments whose start state changed are rerun until convergence. The result
    matches a sequential run, and since an LSTM forgets old inputs, it usually takes two or three iterations. While
    the deltas are not shrinking, rerunning every segment is wasteful, so only the earliest stale one per series runs.
    """
    if "state" not in segments.columns:
        segments = segments.withColumn("state", F.lit(None).cast("array<double>"))
    segment_keys = [name, key, "segment"]
    earlier_segments = segments.where("segment > 0")
    if earlier_segments.isEmpty():
        return segments

    def propagate_states(df: DataFrame) -> DataFrame:
        repartitioned = df.select(*segment_keys, "readings", "state").repartition(
            get_parallelism(df), *segment_keys
        )
        end_states = _run(repartitioned, networks, name, keep_state=True)
        return end_states.select(
            name,
            key,
            (F.col("segment") - 1).alias("segment"),
            F.col("state").alias("handed"),
        )

    start_states = work_table(
        propagate_states(earlier_segments).withColumn("shift", F.lit(math.inf))
    )
    best_delta = math.inf
    is_stale = (F.col("segment") > 0) & (F.col("shift") > STATE_TOLERANCE)
    while max_delta := start_states.where(is_stale).agg(F.max("shift")).first()[0]:
        to_rerun = start_states.where(is_stale).select(
            *segment_keys, F.col("handed").alias("state")
        )
        if max_delta > best_delta / 2:
            to_rerun = top_n_per_group(
                to_rerun, [name, key], [F.desc("segment")], 1
            ).drop("rank")
        new_states = propagate_states(
            earlier_segments.drop("state").join(to_rerun, segment_keys)
        ).withColumnRenamed("handed", "renewed")
        pending_delta = F.when(F.col("state").isNull(), F.col("shift")).otherwise(0.0)
        new_delta = F.coalesce(
            F.array_max(
                F.zip_with("handed", "renewed", lambda old, new: F.abs(old - new))
            ),
            F.lit(0.0),
        )
        updated_columns = [
            F.coalesce("renewed", "handed").alias("handed"),
            (pending_delta + new_delta).alias("shift"),
        ]
        start_states = work_table(
            start_states.join(to_rerun, segment_keys, "left")
            .join(new_states, segment_keys, "left")
            .select(*segment_keys, *updated_columns)
        )
        best_delta = min(best_delta, max_delta)
    with_states = segments.join(start_states, segment_keys, "left").withColumn(
        "state", F.coalesce("handed", "state")
    )
    return with_states.select(segments.columns)


def _run(
    segments: DataFrame, networks: Mapping, name: str, keep_state: bool
) -> DataFrame:
    """Replace ``readings`` and the start ``state`` with ``margin`` and, if ``keep_state`` is set, the end ``state``."""
    passthrough_columns = [
        column for column in segments.columns if column not in ("readings", "state")
    ]
    added_fields = StructType.fromDDL(
        "margin double, state array<double>" if keep_state else "margin double"
    )

    def run_forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for network, rows in split_by_network(batches, networks, name):
            weights = network.weights.astype(float)
            start_states = to_matrix(rows["state"], STATE_SIZE)
            end_states = lstm_cell.compute_final_states(
                weights, network.inputs(rows["readings"]), start_states
            )
            # Round off floating-point noise, which depends on a row's position in the batch and would break ties.
            scored = rows.select(passthrough_columns).append_column(
                "margin", lstm_cell.compute_logits(weights, end_states).round(11)
            )
            yield (
                scored.append_column("state", from_matrix(end_states))
                if keep_state
                else scored
            )

    return segments.mapInArrow(
        run_forward,
        StructType([*segments.select(passthrough_columns).schema, *added_fields]),
    )
