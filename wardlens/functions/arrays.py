"""Between Arrow list columns and NumPy, inside tasks."""

from __future__ import annotations

from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_ragged(column, offset: float = 0.0, factor: float = 1.0) -> list[np.ndarray]:
    """One array of ``(value - offset) * factor`` per row of a list column without nulls."""
    values = (pc.list_flatten(column).to_numpy() - offset) * factor
    edges = accumulate(pc.list_value_length(column).to_pylist(), initial=0)
    return [values[start:end] for start, end in pairwise(edges)]


def to_matrix(column, width: int) -> np.ndarray:
    """A column of equally long lists as a matrix; null rows become zeros."""
    values = pc.list_flatten(column).to_numpy()
    matrix = np.zeros((len(column), width), values.dtype)
    matrix[column.is_valid().to_numpy(zero_copy_only=False)] = values.reshape(-1, width)
    return matrix


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a list column."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def find_tokens(tokens, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every token that is one of ``terms``: its row in the list column, and its place in ``terms``."""
    places = pc.index_in(pc.list_flatten(tokens), terms).fill_null(-1).to_numpy()
    rows = np.repeat(np.arange(len(tokens)), pc.list_value_length(tokens).to_numpy())
    return rows[places >= 0], places[places >= 0]
