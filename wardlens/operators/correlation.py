"""Single-pass Pearson correlations between a few dozen columns, using pairwise-complete rows.

Exploding every row into column pairs would multiply the row count by about a thousand. Instead, the rows of a batch
are grouped by missing-value pattern, each group's moments are computed with one matrix product, and the central
moments are merged (Chan et al., 1983). This avoids precision loss from large offsets, and a column that is constant
over a pair's rows has a variance of exactly 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardlens.operators.partitioning import sketch_salt
from wardlens.session import create_local_dataframe


def pairwise_correlations(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and ``correlation`` for each column pair, where ``feature_a`` precedes ``feature_b``.

    Null, NaN and infinity count as missing. The correlation is null if either column has under two distinct values.
    """
    n_cols = len(feature_cols)

    def merge_and_serialize(moments: Iterable[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "moments": [
                    reduce(
                        _merge_moments, moments, np.zeros((4, n_cols, n_cols))
                    ).tobytes()
                ]
            }
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield merge_and_serialize(
            _compute_moments(rows)
            for batch in batches
            for rows in _group_by_missing_pattern(batch)
        )

    def merge_partials(partials: pa.Table) -> pa.Table:
        return pa.table(
            merge_and_serialize(
                np.frombuffer(blob.as_buffer()).reshape(4, n_cols, n_cols)
                for blob in partials["moments"]
            )
        )

    def compute_correlations(partials: pa.Table) -> pa.Table:
        counts, _, squares, products = np.frombuffer(
            merge_partials(partials)["moments"][0].as_buffer()
        ).reshape(4, n_cols, n_cols)
        pair_indices = np.triu_indices(n_cols, 1)
        denominator = (np.sqrt(squares) * np.sqrt(squares.T))[pair_indices]
        correlation = pa.array(
            np.clip(
                products[pair_indices] / np.where(denominator > 0, denominator, 1),
                -1,
                1,
            ),
            mask=denominator == 0,
        )
        return pa.table(
            {
                "pair": np.arange(len(denominator)),
                "n_rows": np.int64(counts[pair_indices]),
                "correlation": correlation,
            }
        )

    partials_df = (
        df.select(*feature_cols)
        .mapInArrow(aggregate_partition, "moments binary")
        .select("moments", sketch_salt())
    )
    merged_df = partials_df.groupBy("lane").applyInArrow(
        merge_partials, "moments binary"
    )
    correlations_df = merged_df.groupBy().applyInArrow(
        compute_correlations, "pair long, n_rows long, correlation double"
    )
    pair_rows = [
        (pair_id, *pair) for pair_id, pair in enumerate(combinations(feature_cols, 2))
    ]
    pairs_df = create_local_dataframe(
        df.sparkSession, pair_rows, "pair long, feature_a string, feature_b string"
    )
    return (
        pairs_df.join(correlations_df, "pair", "left")
        .fillna(0, ["n_rows"])
        .drop("pair")
    )


def _group_by_missing_pattern(batch: pa.RecordBatch) -> list[np.ndarray]:
    values = np.array(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns], float
    ).T
    patterns = np.packbits(np.isfinite(values), axis=1)
    order = np.lexsort(patterns.T)
    return np.split(
        values[order], np.flatnonzero(np.diff(patterns[order], axis=0).any(axis=1)) + 1
    )


def _compute_moments(rows: np.ndarray) -> np.ndarray:
    """Return per column pair: the row count, the first column's mean and sum of squared deviations, and the co-moment."""
    is_present = np.isfinite(rows[0])
    rows = np.where(is_present, rows, 0.0)
    shifted = rows - rows[0]
    deviations = shifted - shifted.mean(axis=0)
    products = deviations.T @ deviations
    means = rows[0] + shifted.mean(axis=0)
    moments = np.broadcast_arrays(
        len(rows), means[:, None], np.diag(products)[:, None], products
    )
    return np.stack(moments) * np.outer(is_present, is_present)


def _merge_moments(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    counts, delta = a[0] + b[0], b[1] - a[1]
    weight_b = b[0] / np.maximum(counts, 1)
    weighted_delta = a[0] * weight_b * delta
    return np.stack(
        [
            counts,
            a[1] + weight_b * delta,
            a[2] + b[2] + weighted_delta * delta,
            a[3] + b[3] + weighted_delta * delta.T,
        ]
    )
