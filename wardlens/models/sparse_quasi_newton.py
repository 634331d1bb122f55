"""L1 solver step for any number of terms: orthant-wise L-BFGS (OWL-QN; Andrew and Gao, 2007).

The *state* is a table of the free terms: those with a non-zero weight, or a gradient large enough to make it non-zero.
Each term stores its recent weight updates in ``steps``. Its ``pulls`` hold the gradient difference for each of those
updates, the pseudo-gradient and the term's mean value. The next step is the same linear combination of these for every
term. The driver computes the coefficients from inner products alone (vector-free L-BFGS; Chen et al., 2014), so the
amount of data it collects is independent of the number of terms.

Feature values are non-negative, so all terms shift the log-odds in the same direction and would jointly overshoot. Each
term is therefore mean-centred, with the intercept absorbing the offset, and preconditioned by a ``rate`` based on its
own curvature.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardlens.functions.arrays import from_matrix, to_matrix
from wardlens.models.sparse_blocks import Derivatives, align_to_ids

HISTORY_SIZE = 6
# Each group stores its optimality ``violation`` and its metrics (``figures``) in a row with a null id.
STATE_SCHEMA = (
    "id long, weight double, slope double, rate double, steps array<double>, pulls array<double>, "
    "violation double, figures array<double>"
)

_MISS, _MEAN, _N_PULLS = range(HISTORY_SIZE, HISTORY_SIZE + 3)
_N_METRICS = 1 + (1 + HISTORY_SIZE + _N_PULLS) * _N_PULLS
# Until the history captures how terms interact, each term takes this fraction of its coordinate-wise step.
_INITIAL_STEP_SIZE = 0.3
_EPSILON = 1e-9


@dataclass(frozen=True)
class OptimizerState:
    """A checkpointed ``state`` table and its aggregated metrics.

    ``step_products`` holds the inner products of ``steps`` with ``pulls``. ``pull_products`` holds those of ``pulls``
    with each other, weighted by each term's ``rate``.
    """

    state: DataFrame
    objective: float
    violation: float
    intercept_pulls: np.ndarray
    step_products: np.ndarray
    pull_products: np.ndarray

    @classmethod
    def of(cls, state: DataFrame) -> OptimizerState:
        """Aggregate the metrics across all groups."""
        merge_sql = "(total, own) -> zip_with(total, own, (a, b) -> a + b)"
        sum_sql = f"aggregate(array_sort(collect_list(figures)), array_repeat(0D, {_N_METRICS}), {merge_sql})"
        violation, (objective, *products) = (
            state.where("id IS NULL").selectExpr("max(violation)", sum_sql).first()
        )
        intercept_pulls, *products = np.split(
            np.reshape(products, (-1, _N_PULLS)), [1, 1 + HISTORY_SIZE]
        )
        return cls(state, objective, violation, intercept_pulls[0], *products)

    @property
    def gain(self) -> float:
        """The approximate decrease in the objective from a full step."""
        return self.pull_products[_MISS, _MISS]

    def moved(self, step_size: float) -> DataFrame:
        """Return the free terms after a step scaled by ``step_size``. Weights that would flip sign are clipped to 0."""
        step_coefs, grad_coefs, intercept_shift = (
            step_size * coefs for coefs in self._mix()
        )
        step_sql = f"{_dot_product_sql('steps', step_coefs)} + rate * {_dot_product_sql('pulls', grad_coefs)} + if(id = 0, {intercept_shift:.17e}D, 0D)"
        is_positive = "if(previous = 0, slope < 0, previous > 0)"
        weight_sql = f"CASE WHEN id = 0 THEN aim WHEN {is_positive} THEN greatest(aim, 0D) ELSE least(aim, 0D) END"
        passthrough_cols = ["id", "slope", "steps", "pulls"]
        unclipped_df = self.state.where("id IS NOT NULL").selectExpr(
            *passthrough_cols, "weight previous", f"weight - ({step_sql}) aim"
        )
        return unclipped_df.selectExpr(
            *passthrough_cols,
            "previous",
            f"{weight_sql} AS weight",
            "int(NULL) AS slot",
        )

    def _mix(self) -> tuple[np.ndarray, np.ndarray, float]:
        """Run the two-loop recursion to get the coefficients of ``steps`` and ``pulls`` and the intercept shift."""
        products = self.step_products
        centring = np.eye(_N_PULLS)
        centring[_MEAN] -= self.intercept_pulls
        centred = centring.T @ self.pull_products @ centring
        valid_pairs = [
            i for i in range(HISTORY_SIZE) if products[i, i] > 0 and centred[i, i] > 0
        ]
        step_coefs = np.zeros(HISTORY_SIZE)
        grad_coefs = np.eye(_N_PULLS)[_MISS]
        for i in reversed(valid_pairs):
            grad_coefs[i] = -(products[i] @ grad_coefs) / products[i, i]
        scaled = grad_coefs * next(
            (products[i, i] / centred[i, i] for i in reversed(valid_pairs)),
            _INITIAL_STEP_SIZE,
        )
        for i in valid_pairs:
            step_coefs[i] = (
                -grad_coefs[i]
                - (centred[i] @ scaled + step_coefs @ products[:, i]) / products[i, i]
            )
        return (
            step_coefs,
            centring @ scaled,
            -self.pull_products[_MEAN] @ centring @ scaled,
        )


def initialize_state(weights: DataFrame) -> DataFrame:
    """Return ``weights`` with an empty step history, in the format returned by ``OptimizerState.moved``."""
    history_cols = [
        f"array_repeat(0D, {HISTORY_SIZE}) AS steps",
        f"array_repeat(0D, {_N_PULLS}) AS pulls",
        "weight AS previous",
    ]
    return weights.selectExpr(
        "id", "0D AS slope", *history_cols, "weight", "int(NULL) AS slot"
    )


def next_state(found: Derivatives, moved: pa.Table) -> pa.Table:
    """Compute a group's next state and metrics from the derivatives ``found`` at the updated weights ``moved``."""
    ids, state_ids = found.ids, moved["id"]
    weights, prev_weights, prev_grad = (
        align_to_ids(ids, state_ids, moved[name])
        for name in ("weight", "previous", "slope")
    )
    steps = align_to_ids(ids, state_ids, to_matrix(moved["steps"], HISTORY_SIZE)[:, 1:])
    grad_diffs = align_to_ids(
        ids, state_ids, to_matrix(moved["pulls"], _N_PULLS)[:, 1:HISTORY_SIZE]
    )
    pseudo_grad = found.misses(weights)
    means = found.costs * found.moments / (found.variance + _EPSILON)
    # A rare term may have near-zero curvature, so damp its rate to keep the step below 1 + |weight|.
    damping = np.abs(pseudo_grad) / (1 + np.abs(weights)) + _EPSILON
    rates = 1 / (np.maximum(found.curvatures - means * found.moments, 0) + damping)

    is_free = (weights != 0) | (pseudo_grad != 0) | (ids == 0)
    steps = np.column_stack([steps, weights - prev_weights])[is_free]
    grad_basis = np.column_stack(
        [
            grad_diffs,
            (found.slopes - prev_grad) * (weights != prev_weights),
            pseudo_grad,
            means,
        ]
    )[is_free]
    products = (
        np.column_stack([ids[is_free] == 0, steps, rates[is_free, None] * grad_basis]).T
        @ grad_basis
    )
    metrics = np.append(found.loss + found.costs @ np.abs(weights), products)
    columns = {
        "id": ids[is_free],
        "weight": weights[is_free],
        "slope": found.slopes[is_free],
        "rate": rates[is_free],
    }
    tables = [
        pa.table(
            columns | {"steps": from_matrix(steps), "pulls": from_matrix(grad_basis)}
        ),
        pa.table({"violation": [np.abs(pseudo_grad).max()], "figures": [metrics]}),
    ]
    return pa.concat_tables(tables, promote_options="default")


def _dot_product_sql(column: str, coefs: np.ndarray) -> str:
    literals = ", ".join(f"{coef:.17e}D" for coef in coefs)
    return f"aggregate(zip_with({column}, array({literals}), (a, b) -> a * b), 0D, (a, b) -> a + b)"
