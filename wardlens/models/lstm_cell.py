"""Forward and backward passes of a single-layer LSTM with a sigmoid output, on one batch of series within a task.

A network is a flat vector of weights. Gate ``g`` (input, forget, candidate, output) of unit ``u``
is column ``32 * g + u`` of the input, recurrent and bias tensors. A state is a series' hidden
vector followed by its cell vector.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

UNITS = 32
TENSOR_SIZES = {
    "input": 4 * UNITS,
    "recurrent": UNITS * 4 * UNITS,
    "bias": 4 * UNITS,
    "output": UNITS,
    "output_bias": 1,
}
N_WEIGHTS = sum(TENSOR_SIZES.values())

_TENSOR_ENDS = np.cumsum(list(TENSOR_SIZES.values()))
_INPUT, _FORGET, _CANDIDATE, _OUTPUT = range(4)
# sigmoid(z) = tanh(z / 2) / 2 + 1 / 2, so a single tanh call activates all four gates.
_GATE_SCALE = np.float32([0.5, 0.5, 1, 0.5])[:, None, None]
_GATE_OFFSET = 1 - _GATE_SCALE
_MEMORY_TIMESCALE_RANGE = (2, 200)
_FORWARD_BATCH_SIZE = 256
# Backpropagation stores about 6 kB per reading, so batches with more readings than this are processed in chunks.
_MAX_TAPE_READINGS = 30_000
# Keeps the vanishing gradient of a long series out of the subnormal range, where arithmetic is very slow.
_UNDERFLOW_THRESHOLD = 1e-20

# Gradients with respect to the weights and to each series' start state.
Gradients = tuple[np.ndarray, np.ndarray]


def split_tensors(weights: np.ndarray) -> list[np.ndarray]:
    """Return flat views of a network's tensors, in ``TENSOR_SIZES`` order."""
    return np.split(weights, _TENSOR_ENDS[:-1])


def initialize_weights(seed: int) -> np.ndarray:
    """Create Glorot input and output weights, orthogonal recurrent weights, and chrono-initialised gate biases.

    A unit with forget bias ``log(n)`` retains information for about n steps (Tallec and Ollivier, 2018). Without
    long timescales at initialisation, gradients would vanish before reaching a series' first readings. The input
    gate gets the negated bias, so that a cell averages over its n steps; summing them would saturate it.
    """
    rng = np.random.default_rng(seed)
    weights = np.zeros(N_WEIGHTS, np.float32)
    w_input, w_recurrent, bias, w_output, _ = split_tensors(weights)
    for tensor in (w_input, w_output):
        tensor[:] = rng.uniform(-1, 1, tensor.size) * np.sqrt(6 / (1 + tensor.size))
    w_recurrent[:] = np.linalg.qr(rng.normal(size=(4 * UNITS, UNITS)))[0].T.ravel()
    forget_bias = np.log(np.geomspace(*_MEMORY_TIMESCALE_RANGE, UNITS))
    bias.reshape(4, UNITS)[[_FORGET, _INPUT]] = forget_bias, -forget_bias
    return weights


def compute_final_states(
    weights: np.ndarray, series: Sequence, start_states: np.ndarray
) -> np.ndarray:
    """Return the final state of each series, starting from its row of ``start_states``."""
    order = _argsort_by_length_desc(series)
    end_states = np.empty_like(start_states)
    for rows in np.split(
        order, range(_FORWARD_BATCH_SIZE, len(order), _FORWARD_BATCH_SIZE)
    ):
        end_states[rows] = _forward_pass(
            weights, [series[i] for i in rows], start_states[rows]
        )
    return end_states


def compute_logits(weights: np.ndarray, states: np.ndarray) -> np.ndarray:
    """Return the log-odds of the positive class for each final state."""
    *_, w_output, output_bias = split_tensors(weights)
    return (states[:, :UNITS] * w_output).sum(axis=1) + output_bias


def compute_loss_gradients(
    weights: np.ndarray, series: Sequence, labels: np.ndarray, start_states: np.ndarray
) -> Gradients:
    """Compute the gradients of the summed cross-entropy loss by backpropagation through time."""
    *_, w_output, _ = split_tensors(weights)
    d_output = np.zeros(UNITS + 1, weights.dtype)

    def backprop_output_layer(rows: np.ndarray, end_states: np.ndarray) -> np.ndarray:
        error = (
            0.5 + 0.5 * np.tanh(compute_logits(weights, end_states) / 2) - labels[rows]
        ).astype(weights.dtype)
        d_output[:] += np.append(error @ end_states[:, :UNITS], error.sum())
        return np.outer(error, np.append(w_output, np.zeros_like(w_output)))

    d_weights, d_start_states = _backpropagate(
        weights, series, start_states, backprop_output_layer
    )
    d_weights[_TENSOR_ENDS[2] :] = d_output
    return d_weights, d_start_states


def compute_chained_gradients(
    weights: np.ndarray,
    series: Sequence,
    d_end_states: np.ndarray,
    start_states: np.ndarray,
) -> Gradients:
    """Like ``compute_loss_gradients``, but for earlier segments of series, given the gradients of their end states."""
    return _backpropagate(
        weights, series, start_states, lambda rows, _: d_end_states[rows]
    )


def _backpropagate(
    weights: np.ndarray,
    series: Sequence,
    start_states: np.ndarray,
    end_gradient_fn: Callable,
) -> Gradients:
    order = _argsort_by_length_desc(series)
    chunk_ids = np.cumsum([len(series[i]) for i in order]) // _MAX_TAPE_READINGS
    d_weights = np.zeros_like(weights)
    d_start_states = np.empty_like(start_states)
    for rows in np.split(order, np.flatnonzero(np.diff(chunk_ids)) + 1):
        tape = []
        end_states = _forward_pass(
            weights, [series[i] for i in rows], start_states[rows], tape
        )
        d_layer, d_start_states[rows] = _backward_pass(
            weights, tape, end_gradient_fn(rows, end_states)
        )
        d_weights[: len(d_layer)] += d_layer
    return d_weights, d_start_states


def _backward_pass(
    weights: np.ndarray, tape: list, d_end_states: np.ndarray
) -> Gradients:
    # Terms that do not depend on later time steps are vectorised across all steps.
    inputs, gates, prev_cell, tanh_cell = (
        np.concatenate(arrays, axis=-2) for arrays in zip(*tape)
    )
    d_gates = gates * (1 - gates)
    d_gates[_INPUT] *= gates[_CANDIDATE]
    d_gates[_FORGET] *= prev_cell
    d_gates[_CANDIDATE] = (1 - gates[_CANDIDATE] ** 2) * gates[_INPUT]
    d_gates[_OUTPUT] *= tanh_cell
    hidden_to_cell = gates[_OUTPUT] * (1 - tanh_cell**2)

    w_recurrent_t = (
        split_tensors(weights)[1].reshape(UNITS, 4, UNITS).transpose(1, 2, 0).copy()
    )
    d_hidden = d_end_states[:, :UNITS].copy()
    d_cell = d_end_states[:, UNITS:].copy()
    end = len(inputs)
    for n in [len(step[0]) for step in reversed(tape)]:
        step = slice(end - n, end)
        d_cell[:n] += d_hidden[:n] * hidden_to_cell[step]
        d_gates[:_OUTPUT, step] *= d_cell[:n]
        d_gates[_OUTPUT, step] *= d_hidden[:n]
        np.add.reduce(
            d_gates[:, step] @ w_recurrent_t,
            initial=_UNDERFLOW_THRESHOLD,
            out=d_hidden[:n],
        )
        d_cell[:n] *= gates[_FORGET, step]
        end -= n
    return (inputs.T @ d_gates).transpose(1, 0, 2).ravel(), np.hstack(
        [d_hidden, d_cell]
    )


def _argsort_by_length_desc(series: Sequence) -> np.ndarray:
    return np.argsort([-len(values) for values in series], kind="stable")


def _forward_pass(
    weights: np.ndarray,
    series: Sequence,
    start_states: np.ndarray,
    tape: list | None = None,
) -> np.ndarray:
    """Run the LSTM over series sorted by descending length, so that the active series are always the first ``n``."""
    lengths = np.array([len(values) for values in series])
    values = np.concatenate(series)
    offsets = np.cumsum(lengths) - lengths
    # A single matrix product computes all gates from the reading, the hidden vector and a constant 1 for the bias.
    w_gates = (
        weights[: _TENSOR_ENDS[2]].reshape(-1, 4, UNITS).transpose(1, 0, 2).copy()
        * _GATE_SCALE
    )
    inputs = np.ones((len(series), UNITS + 2), weights.dtype)
    hidden = inputs[:, 1:-1]
    cell = start_states[:, UNITS:].copy()
    hidden[:] = start_states[:, :UNITS]
    for step, n in enumerate(
        (len(series) - np.cumsum(np.bincount(lengths))[:-1]).tolist()
    ):
        inputs[:n, 0] = values[offsets[:n] + step]
        gates = np.tanh(inputs[:n] @ w_gates)
        gates *= _GATE_SCALE
        gates += _GATE_OFFSET
        new_cell = gates[_FORGET] * cell[:n] + gates[_INPUT] * gates[_CANDIDATE]
        tanh_cell = np.tanh(new_cell)
        if tape is not None:
            tape.append((inputs[:n].copy(), gates, cell[:n].copy(), tanh_cell))
        cell[:n] = new_cell
        hidden[:n] = gates[_OUTPUT] * tanh_cell
    return np.hstack([hidden, cell])
