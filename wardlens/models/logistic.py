"""L2-regularised logistic regression on a few dozen columns, with min-max scaling fitted on the same rows.

The objective is ``strength * summed log-loss + squared weights / 2``, with an unpenalised intercept. It is
solved by Newton's method: each pass over the data sums a gradient and a Hessian per task. This converges
in under ten passes, whereas L-BFGS needs dozens on collinear features, and any number of regressions
(feature sets, folds, strengths) can share those passes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.numeric import all_finite, quoted, sigmoid
from wardlens.functions.splits import is_binary
from wardlens.session import checkpoint, create_local_dataframe
from wardlens.sources.schemas import require_columns

INTERCEPT = "(intercept)"
MODEL_SCHEMA = "feature string, weight double, min_value double, max_value double, n_train bigint, iterations int"

MAX_PASSES = 100
# A fit has converged when a step changes every feature's contribution to the log-odds by less than this.
# Newton's method converges quadratically, so the remaining error is about 1e-8.
CONVERGENCE_TOLERANCE = 1e-4
MAX_TASKS_COLLECTED = 64
_CACHE_BLOCK_ROWS = 1024


@dataclass(frozen=True)
class RegressionSpec:
    """Specification of one model, trained on the ``rows`` that have a 0/1 label and no missing ``features``."""

    features: Sequence[str]
    scaled: Sequence[str]
    strength: float
    rows: Column


@dataclass(frozen=True)
class LinearModel:
    """Model weights and the training range of each scaled feature.

    If the training data lacked a class, the model is unfitted: weights and intercept are None and scores are null.
    """

    weights: Mapping[str, float | None]
    intercept: float | None
    ranges: Mapping[str, tuple[float, float]] = field(default_factory=dict)
    n_train: int | None = None
    iterations: int | None = None

    @property
    def is_fitted(self) -> bool:
        """Whether the model has weights to score with."""
        return self.intercept is not None

    def margin(self) -> Column:
        """Return the log-odds for rows with no missing features. Scaled values are not clipped."""
        if not self.is_fitted:
            return F.lit(None).cast("double")
        constant, terms = self.intercept, []
        for name, weight in self.weights.items():
            low, high = self.ranges.get(name, (0.0, 1.0))
            if high > low:
                slope = weight / (high - low)
                constant -= slope * low
                terms.append(f"{slope!r}D * {quoted(name)}")
        return F.expr(" + ".join([f"{constant!r}D", *terms]))

    def scaled_input(self, name: str) -> str:
        """Return the SQL expression for a feature after scaling. A scaled feature that was constant in training is 0."""
        low, high = self.ranges.get(name, (0.0, 1.0))
        return f"({quoted(name)} - {low!r}D) / {high - low!r}D" if high > low else "0D"

    def probability(self) -> Column:
        """Return the positive-class probability, or null for rows with a missing feature."""
        return F.when(all_finite(list(self.weights)), sigmoid(self.margin()))

    def to_rows(self) -> list[tuple]:
        """Serialise the model to ``MODEL_SCHEMA`` rows, including the intercept."""
        return [
            (
                name,
                weight,
                *self.ranges.get(name, (None, None)),
                self.n_train,
                self.iterations,
            )
            for name, weight in {**self.weights, INTERCEPT: self.intercept}.items()
        ]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the scaler and model as a single DataFrame for storage."""
        return create_local_dataframe(spark, self.to_rows(), MODEL_SCHEMA)

    @classmethod
    def from_rows(cls, rows: Sequence[Row]) -> LinearModel:
        """Build a model from rows of ``feature`` and ``weight``. The other ``MODEL_SCHEMA`` columns are optional."""
        entries = {row.feature: row.asDict() for row in rows}
        if len(entries) < len(rows) or None in entries:
            raise ValueError("A model must name each of its features exactly once")
        intercept_entry = entries.pop(INTERCEPT, {"weight": 0.0})
        intercept = intercept_entry["weight"]
        weights = {name: entry["weight"] for name, entry in entries.items()}
        values = {intercept, *weights.values()}
        if values != {None} and not all(
            value is not None and math.isfinite(value) for value in values
        ):
            raise ValueError("A model's weights must be finite numbers")
        if not weights:
            raise ValueError("A model must have at least one feature")
        ranges = {
            n: (e["min_value"], e["max_value"])
            for n, e in entries.items()
            if e.get("min_value") is not None
        }
        return cls(
            dict(sorted(weights.items())),
            intercept,
            ranges,
            intercept_entry.get("n_train"),
            intercept_entry.get("iterations"),
        )

    @classmethod
    def from_table(cls, table: DataFrame, columns: Sequence[str]) -> LinearModel:
        """Load a stored or user-supplied model, raising if it uses a feature that is not in ``columns``."""
        model = cls.from_rows(
            table.withColumn("weight", F.col("weight").cast("double")).take(
                len(columns) + 2
            )
        )
        require_columns(list(columns), list(model.weights), "The table to score")
        return model


def fit_logistic(
    df: DataFrame, label: str, specs: Mapping[Hashable, RegressionSpec]
) -> dict[Hashable, LinearModel]:
    """Fit every regression in ``specs`` to convergence, sharing passes over ``df``."""
    features = sorted({name for spec in specs.values() for name in spec.features})
    row_filters = [spec.rows for spec in specs.values()]
    training = df.where(
        is_binary(label) & reduce(lambda a, b: a | b, row_filters)
    ).select(
        label,
        *features,
        *(
            F.when(row_filter, 1).alias(f"_uses_{i}")
            for i, row_filter in enumerate(row_filters)
        ),
    )
    # Column indices for each regression: its label, its features, and an indicator that is null on excluded rows.
    columns = [
        [
            0,
            *(1 + features.index(name) for name in spec.features),
            1 + len(features) + i,
        ]
        for i, spec in enumerate(specs.values())
    ]
    aggregator = _PassAggregator(training)
    bounds = aggregator.run([(c, _column_bounds, 2 * len(c)) for c in columns], "max")
    solvers = [_NewtonSolver(*args) for args in zip(specs.values(), columns, bounds)]
    for _ in range(MAX_PASSES):
        active_solvers = [solver for solver in solvers if not solver.done]
        if not active_solvers:
            return {name: solver.model() for name, solver in zip(specs, solvers)}
        for solver, sums in zip(
            active_solvers,
            aggregator.run([solver.request() for solver in active_solvers], "sum"),
        ):
            solver.advance(sums)
    raise ArithmeticError(
        f"Logistic regression did not converge in {MAX_PASSES} passes"
    )


class _PassAggregator:
    """Runs aggregation passes that reduce numeric rows to a few fixed-size vectors."""

    def __init__(self, df: DataFrame):
        def pack_blocks(batches):
            for batch in batches:
                matrix = np.array(
                    [column.to_numpy(zero_copy_only=False) for column in batch.columns],
                    float,
                )
                blocks = np.array_split(
                    matrix, math.ceil(len(batch) / _CACHE_BLOCK_ROWS), axis=1
                )
                yield pa.record_batch({"matrix": [block.tobytes() for block in blocks]})

        # Converting rows cell by cell costs more than the arithmetic, so convert once and checkpoint the result.
        self.matrices = checkpoint(df.mapInArrow(pack_blocks, "matrix binary"))
        self.width, self.n_tasks = len(df.columns), self.matrices.rdd.getNumPartitions()

    def run(
        self, requests: Sequence[tuple[list[int], Callable, int]], how: str
    ) -> list[np.ndarray]:
        """For each (columns, statistic, size) request, return the statistic's 'sum' or 'max' over complete rows."""
        combine, aggregate, identity = (
            (np.add, F.sum, 0.0) if how == "sum" else (np.maximum, F.max, -np.inf)
        )
        width = self.width
        end_offsets = np.cumsum([size for _, _, size in requests])

        def aggregate_partition(batches):
            total = np.full(end_offsets[-1], identity)
            for matrix in (matrix for batch in batches for matrix in batch["matrix"]):
                values = np.frombuffer(matrix.as_buffer()).reshape(width, -1)
                is_finite = np.isfinite(values)
                stats = [
                    statistic(values[c].compress(is_finite[c].all(axis=0), axis=1))
                    for c, statistic, _ in requests
                ]
                total = combine(total, np.concatenate(stats))
            yield pa.record_batch({"position": np.arange(len(total)), "value": total})

        partials = self.matrices.mapInArrow(
            aggregate_partition, "position long, value double"
        )
        if self.n_tasks > MAX_TASKS_COLLECTED:
            partials = partials.groupBy("position").agg(
                aggregate("value").alias("value")
            )
        collected = partials.toArrow()
        result = np.full(end_offsets[-1], identity)
        combine.at(
            result, collected["position"].to_numpy(), collected["value"].to_numpy()
        )
        return np.split(result, end_offsets[:-1])


def _column_bounds(values: np.ndarray) -> np.ndarray:
    """Return the negated minima followed by the maxima. ``values`` has one row per data column."""
    return np.concatenate(
        [-values.min(axis=1, initial=np.inf), values.max(axis=1, initial=-np.inf)]
    )


class _NewtonSolver:
    """Solver state for one regression. The last coefficient is the intercept, on the all-ones indicator column."""

    def __init__(self, spec: RegressionSpec, columns: list[int], bounds: np.ndarray):
        self.regression, self.columns = spec, columns
        low = -bounds[: len(columns)]
        high = bounds[len(columns) :]
        self.has_both_classes = low[0] < high[0]
        self.low, self.high = low[1:], high[1:]
        # A constant feature is collinear with the unpenalised intercept, so its weight stays 0.
        self.free = np.append((self.low < self.high)[:-1], True)
        is_scaled = self.free & [
            *(name in spec.scaled for name in spec.features),
            False,
        ]
        self.origin, self.unit = np.where(is_scaled, self.low, 0.0), np.where(
            is_scaled, self.high - self.low, 1.0
        )
        self.reach = (
            np.maximum(abs(self.low - self.origin), abs(self.high - self.origin))
            / self.unit
        )
        self.weights, self.step = np.zeros(len(self.free)), np.zeros(len(self.free))
        self.objective = np.inf
        self.n_train = 0
        self.iterations = 0
        self.done = False

    def request(self) -> tuple[list[int], Callable, int]:
        """Build the next aggregation request: row count, log-loss, gradient and Hessian at the trial weights."""
        trial_weights = self.weights + self.step
        offset = self.origin[:, None]
        scale = self.unit[:, None]

        def compute_derivatives(values: np.ndarray) -> np.ndarray:
            y, x = values[0], (values[1:] - offset) / scale
            margin = trial_weights @ x
            p = 0.5 + 0.5 * np.tanh(margin / 2)
            loss = (np.logaddexp(0, margin) - y * margin).sum()
            weighted = x * np.sqrt(p * (1 - p))
            return np.concatenate(
                [[len(y), loss], x @ (p - y), (weighted @ weighted.T).ravel()]
            )

        return (
            self.columns,
            compute_derivatives,
            2 + len(trial_weights) + len(trial_weights) ** 2,
        )

    def advance(self, sums: np.ndarray) -> None:
        """Accept the trial weights and solve for the next step, or halve the step if the objective increased."""
        size = len(self.weights)
        strength = self.regression.strength
        self.n_train = int(sums[0])
        if not self.has_both_classes:
            self.done = True
            return
        self.iterations += 1
        trial_weights = self.weights + self.step
        penalty_mask = np.append(np.ones(size - 1), 0.0)
        objective = strength * sums[1] + penalty_mask @ trial_weights**2 / 2
        if objective > self.objective * (1 + 1e-12):
            self.step /= 2
            return
        gradient = strength * sums[2 : 2 + size] + penalty_mask * trial_weights
        hessian = strength * sums[2 + size :].reshape(size, size) + np.diag(
            penalty_mask
        )
        self.weights, self.objective = trial_weights, objective
        self.step[self.free] = -np.linalg.solve(
            hessian[np.ix_(self.free, self.free)], gradient[self.free]
        )
        self.done = np.abs(self.step * self.reach).max() < CONVERGENCE_TOLERANCE

    def model(self) -> LinearModel:
        """Return the model with the final step applied."""
        names = self.regression.features
        if not self.has_both_classes:
            return LinearModel(dict.fromkeys(sorted(names)), None, {}, self.n_train, 0)
        *weights, intercept = (self.weights + self.step).tolist()
        bounds = zip(names, self.low.tolist(), self.high.tolist())
        ranges = {
            name: (low, high)
            for name, low, high in bounds
            if name in self.regression.scaled
        }
        return LinearModel(
            dict(sorted(zip(names, weights))),
            intercept,
            ranges,
            self.n_train,
            self.iterations,
        )
