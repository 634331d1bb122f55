"""L1 solver step for a small *active set*: proximal Newton on a single block of terms.

The active set contains the terms with non-zero weights plus those with the largest gradients, and is updated each pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from wardlens.models.sparse_blocks import WEIGHTS_SCHEMA, Derivatives, align_to_ids

# Metrics that each step returns to the driver in a row with a null id.
METRIC_COLUMNS = ("loss", "objective", "linear", "quadratic", "violation", "n_active")
STATE_SCHEMA = ", ".join(
    [WEIGHTS_SCHEMA, *(f"{name} double" for name in METRIC_COLUMNS)]
)

# Activate a term shortly before its gradient reaches the L1 penalty, so its curvature is available when needed.
_NEAR_ACTIVE_THRESHOLD = 0.7
_MAX_BLOCK_STEPS = 2000
_BLOCK_TOLERANCE = 1e-4


def step(
    found: Derivatives, active: pa.Table, damping: float, first_active_terms: int
) -> pa.Table:
    """Return the next active set and its weights, plus a row of metrics. The Hessian is scaled by ``damping``."""
    ids = found.ids
    gradient = found.slopes
    penalties = found.costs
    weights = align_to_ids(ids, active["id"], active["weight"])
    new_weights = np.zeros(len(ids))
    indices = np.searchsorted(ids, active.sort_by("slot")["id"].to_numpy())
    hessian = found.hessian(len(active))
    new_weights[indices] = _proximal_step(
        damping * hessian, gradient[indices], weights[indices], penalties[indices]
    )
    delta = new_weights - weights
    selected = _select_active_set(
        (new_weights != 0) | (ids == 0),
        weights != 0,
        np.abs(gradient),
        first_active_terms,
    )
    metrics = {
        "loss": found.loss,
        "objective": found.loss + penalties @ np.abs(weights),
        "linear": gradient @ delta,
        "quadratic": delta[indices] @ hessian @ delta[indices] / 2,
        "violation": np.abs(found.misses(weights)).max(),
        "n_active": float(len(selected)),
    }
    rows = pa.table(
        {
            "id": ids[selected],
            "slot": np.arange(len(selected), dtype=np.int32),
            "weight": new_weights[selected],
        }
    )
    return pa.concat_tables(
        [rows, pa.Table.from_pylist([metrics])], promote_options="default"
    )


def _select_active_set(
    is_nonzero: np.ndarray,
    was_nonzero: np.ndarray,
    abs_gradient: np.ndarray,
    min_top_k: int,
) -> np.ndarray:
    """Return the indices of the non-zero terms, then the top-k candidates by gradient, then the newly zeroed terms.

    k is the number of non-zero terms, but at least ``min_top_k``.
    """
    candidates = np.flatnonzero(
        ~is_nonzero & ~was_nonzero & (abs_gradient > _NEAR_ACTIVE_THRESHOLD)
    )
    top_k = max(min_top_k, is_nonzero.sum())
    top_candidates = candidates[
        np.argsort(-abs_gradient[candidates], kind="stable")[:top_k]
    ]
    return np.concatenate(
        [
            np.flatnonzero(is_nonzero),
            top_candidates,
            np.flatnonzero(was_nonzero & ~is_nonzero),
        ]
    )


def _proximal_step(
    hessian: np.ndarray, gradient: np.ndarray, start: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimise the quadratic model around ``start`` plus the L1 penalty by accelerated soft-thresholding (FISTA)."""
    scale = np.sqrt(np.diag(hessian)) + 1e-9
    # All Hessian entries are non-negative, so these step sizes are safe by Gershgorin's bound.
    step_sizes = 1 / (scale * (hessian @ (1 / scale)) + 1e-9)
    current = start
    lookahead = start
    momentum_steps = 0
    initial_residual = None
    for _ in range(_MAX_BLOCK_STEPS):
        prox_input = lookahead - step_sizes * (gradient + hessian @ (lookahead - start))
        updated = np.sign(prox_input) * np.maximum(
            np.abs(prox_input) - step_sizes * penalties, 0
        )
        residual = (updated - lookahead) / step_sizes
        initial_residual = initial_residual or np.abs(residual).max()
        if np.abs(residual).max() <= _BLOCK_TOLERANCE * initial_residual:
            break
        momentum_steps = momentum_steps + 1 if residual @ (updated - current) > 0 else 0
        current, lookahead = updated, updated + momentum_steps / (
            momentum_steps + 3
        ) * (updated - current)
    return updated
