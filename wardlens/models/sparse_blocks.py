"""Aggregation for one L1 solver pass: partial sums are computed over document tiles and merged per term group.

A term id encodes the group number in its high bits and the position within the group in its low bits. Id 0 is the
intercept, an unpenalised term with value 1 in every document. Terms with a *slot* form the *block*, for which the full
Hessian is computed. Each *bundle* of tiles emits one row of partial sums (a *report*) per group. The row holds the
positions of the bundle's terms in that group (``places``), three ``term_sums`` per term, and all other ``sums`` as one
sparse vector indexed by ``keys``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

POSITION_BITS = 33
TILE_FRAGMENT_SCHEMA = "tile int, entries binary"
TILE_SCHEMA = (
    "tile int, ids array<long>, labels binary, scales binary, terms binary, values binary, sizes binary, "
    "documents binary"
)
PARTIAL_SUMS_SCHEMA = (
    "group int, sender int, places binary, term_sums binary, keys binary, sums binary"
)
WEIGHTS_SCHEMA = "id long, slot int, weight double"

# Reserved keys, which sort after the keys of all Hessian entries.
_VARIANCE, _LOSS = 1 << 40, 2 << 40
_SLOT_BITS = 20


@dataclass(frozen=True)
class Derivatives:
    """A group's sums over all tiles. ``ids`` are sorted, and only the intercept's group receives the ``loss``.

    ``slopes`` is the loss gradient. ``moments`` and ``curvatures`` sum each term's values and squared values, weighted
    by the variance of the document's label. ``variance`` is the sum of those variances.
    """

    ids: np.ndarray
    slopes: np.ndarray
    moments: np.ndarray
    curvatures: np.ndarray
    cells: np.ndarray
    cell_sums: np.ndarray
    variance: float
    loss: float

    @classmethod
    def of(cls, reports: pa.Table) -> Derivatives:
        """Aggregate the partial sums for one group."""
        positions, term_sums, keys, sums = _merge_partial_sums(reports)
        cell_sums, variance, loss = np.split(
            sums, np.searchsorted(keys, [_VARIANCE, _LOSS])
        )
        ids = (reports["group"][0].as_py() << POSITION_BITS) + positions.astype(
            np.int64
        )
        return cls(
            ids,
            *term_sums.T.copy(),
            keys[: len(cell_sums)],
            cell_sums,
            variance.sum(),
            loss.sum(),
        )

    @property
    def costs(self) -> np.ndarray:
        """The L1 penalty coefficient of each term: 0 for the intercept and 1 otherwise."""
        return (self.ids > 0).astype(float)

    def misses(self, weights: np.ndarray) -> np.ndarray:
        """Return the pseudo-gradient: each term's gradient minus the nearest value at which its weight is optimal."""
        optimal_gradient = np.where(
            weights == 0, np.clip(self.slopes, -1, 1), -np.sign(weights)
        )
        return self.slopes - self.costs * optimal_gradient

    def hessian(self, n_slots: int) -> np.ndarray:
        """Return the block's Hessian, indexed by slot."""
        upper = np.zeros((n_slots, n_slots))
        upper[np.divmod(self.cells, 1 << _SLOT_BITS)] = self.cell_sums
        return np.maximum(upper, upper.T)


@dataclass(frozen=True)
class _Tile:
    """Document vectors compressed to about two bytes per entry, since every pass transfers all tiles to Python.

    An entry is a term's TF-IDF value times the document's L2 normalisation factor. Each term has few distinct TF-IDF
    values, so entries are run-length encoded. Each run stores its index into the sorted ``ids`` (in ``terms``), its
    value and its size, and each entry stores only its document index. The intercept has no run.
    """

    ids: np.ndarray
    labels: np.ndarray
    scales: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    sizes: np.ndarray
    documents: np.ndarray

    @classmethod
    def of(cls, row: pa.Table) -> _Tile:
        """Decode a row produced by ``pack_tile``."""
        labels = _unpack_column(row["labels"], np.int8)
        scales, values = (
            _unpack_column(row[name], float) for name in ("scales", "values")
        )
        terms, sizes = (
            _unpack_column(row[name], np.int32) for name in ("terms", "sizes")
        )
        documents = _unpack_column(
            row["documents"], np.min_scalar_type(len(labels))
        ).astype(np.intp)
        return cls(
            row["ids"][0].values.to_numpy(),
            labels,
            scales,
            terms,
            values,
            sizes,
            documents,
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each document's log-odds, given ``weights`` aligned with ``ids``."""
        contributions = np.repeat(self.values * weights[self.terms], self.sizes)
        return weights[0] + self.scales * np.bincount(
            self.documents, contributions, len(self.labels)
        )

    def sums(
        self, residuals: np.ndarray, variances: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the gradient, moment and curvature arrays, each aligned with ``ids``."""
        entry_factors = np.empty(len(self.documents))
        run_starts = np.cumsum(self.sizes) - self.sizes
        for factors, power in ((residuals, 1), (variances, 1), (variances, 2)):
            # Indices are always in range; "clip" only avoids the output buffer copy that NumPy makes by default.
            (factors * self.scales**power).take(
                self.documents, out=entry_factors, mode="clip"
            )
            run_sums = self.values**power * np.add.reduceat(entry_factors, run_starts)
            yield np.append(factors.sum(), np.bincount(self.terms, run_sums)[1:])

    def hessian(self, block_ids: np.ndarray, variances: np.ndarray) -> np.ndarray:
        """Return the Hessian for the terms in ``block_ids``, which need not occur in this tile."""
        dense = np.zeros((len(block_ids), len(self.labels)))
        run_ends = np.cumsum(self.sizes)
        starts, stops = (
            np.searchsorted(self.ids[self.terms], block_ids, side)
            for side in ("left", "right")
        )
        for row, start, stop in zip(dense, starts, stops):
            if start < stop:
                values = np.repeat(self.values[start:stop], self.sizes[start:stop])
                row[
                    self.documents[
                        run_ends[stop - 1] - len(values) : run_ends[stop - 1]
                    ]
                ] = values
        dense *= self.scales * np.sqrt(variances)
        dense[block_ids == 0] = np.sqrt(variances)
        return dense @ dense.T


def parcel_entries(
    batches: Iterator[pa.RecordBatch], n_entries: int
) -> Iterator[pa.RecordBatch]:
    """Pack roughly ``n_entries`` entries at a time into one fragment per tile, so Spark shuffles and sorts few rows."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= n_entries:
            yield _build_tile_fragments(pa.concat_batches(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _build_tile_fragments(pa.concat_batches(buffer))


def pack_tile(parcels: pa.Table) -> pa.Table:
    """Pack a tile's fragments into one row of unit vectors. Entries with a null ``id`` only contribute to the norm."""
    entries = pa.concat_tables(
        pa.ipc.open_stream(fragment.as_buffer()).read_all()
        for fragment in parcels["entries"]
    )
    documents = pc.dictionary_encode(
        entries["key"].combine_chunks(), "encode"
    ).indices.to_numpy()
    values = entries["value"].fill_null(0.0).to_numpy()
    ids = entries["id"].fill_null(0).to_numpy()
    norms = np.sqrt(np.bincount(documents, values**2))
    labels = np.zeros(len(norms), np.int8)
    labels[documents] = entries["label"].to_numpy()
    order = np.lexsort((values, ids))[np.count_nonzero(ids == 0) :]
    values, ids = values[order], ids[order]
    run_starts = np.flatnonzero(
        (np.diff(ids, prepend=0) != 0) | (np.diff(values, prepend=0) != 0)
    )
    unique_ids = np.union1d(0, ids[run_starts])
    arrays = {
        "labels": labels,
        "scales": 1 / np.where(norms > 0, norms, 1),
        "terms": np.int32(np.searchsorted(unique_ids, ids[run_starts])),
        "values": values[run_starts],
        "sizes": np.int32(np.diff(run_starts, append=len(ids))),
        "documents": documents[order].astype(np.min_scalar_type(len(labels))),
    }
    return pa.table(
        {"tile": parcels["tile"][:1], "ids": [unique_ids]}
        | {name: [a.tobytes()] for name, a in arrays.items()}
    )


def compute_bundle_sums(
    tiles: pa.Table, weights: pa.Table, strength: float
) -> pa.Table:
    """Compute a bundle's partial sums for each group it has terms in, given the ``weights`` of those terms."""
    # Each tile's ids are already sorted, so a stable sort only needs to merge them.
    all_ids = np.sort(pc.list_flatten(tiles["ids"]).to_numpy(), kind="stable")
    ids = all_ids[np.diff(all_ids, prepend=-1) != 0]
    block = weights.filter(weights["slot"].is_valid()).sort_by("slot")
    aligned_weights = align_to_ids(ids, weights["id"], weights["weight"])
    term_totals = np.zeros((3, len(ids)))
    hessian = np.zeros((len(block), len(block)))
    loss = 0.0
    for row_idx in np.argsort(tiles["tile"].to_numpy()):
        tile = _Tile.of(tiles.slice(row_idx, 1))
        indices = np.searchsorted(ids, tile.ids)
        margins = tile.margins(aligned_weights[indices])
        probabilities = 0.5 + 0.5 * np.tanh(margins / 2)
        variances = probabilities * (1 - probabilities)
        for total, tile_sums in zip(
            term_totals, tile.sums(probabilities - tile.labels, variances)
        ):
            total[indices] += tile_sums
        loss += (np.logaddexp(0, margins) - tile.labels * margins).sum()
        if len(block):
            hessian += tile.hessian(block["id"].to_numpy(), variances)
    sender = tiles["bundle"][0].as_py()
    groups = ids >> POSITION_BITS
    positions = np.int32(ids % (1 << POSITION_BITS))
    slots, (rows, cols) = block["slot"].to_numpy().astype(np.int64), np.nonzero(
        np.triu(hessian)
    )
    keys = np.append((slots[rows] << _SLOT_BITS) + slots[cols], [_LOSS, _VARIANCE])
    sums = strength * np.append(hessian[rows, cols], [loss, term_totals[1, 0]])
    term_sums = strength * term_totals.T
    partial_sums = []
    for indices in _group_indices(groups):
        # Only the intercept's group needs the Hessian and loss; the others need just the variance.
        group = groups[indices[0]]
        key_slice = slice(-1 if group else 0, None)
        partial_sums.append(
            (
                group,
                sender,
                positions[indices],
                term_sums[indices],
                keys[key_slice],
                sums[key_slice],
            )
        )
    return _build_sums_table(partial_sums)


def merge_reports(reports: pa.Table) -> pa.Table:
    """Merge one group's partial sums into a single row."""
    return _build_sums_table(
        [
            (
                reports["group"][0].as_py(),
                reports["sender"][0].as_py(),
                *_merge_partial_sums(reports),
            )
        ]
    )


def align_to_ids(
    ids: np.ndarray, value_ids: pa.ChunkedArray, values: pa.ChunkedArray | np.ndarray
) -> np.ndarray:
    """Reindex ``values`` from ``value_ids`` to the sorted ``ids``, filling missing entries with zeros."""
    values = np.asarray(values)
    aligned = np.zeros((len(ids), *values.shape[1:]))
    aligned[np.searchsorted(ids, value_ids.to_numpy())] = values
    return aligned


def _group_indices(values: np.ndarray) -> list[np.ndarray]:
    """Return an array of indices for each distinct value."""
    order = np.argsort(values, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(values[order])) + 1)


def _build_tile_fragments(entries: pa.RecordBatch) -> pa.RecordBatch:
    tile_ids, entries = entries["tile"].to_numpy(), entries.drop_columns("tile")
    indices_by_tile = _group_indices(tile_ids)
    fragments = [_serialize_batch(entries.take(indices)) for indices in indices_by_tile]
    return pa.record_batch(
        {
            "tile": tile_ids[[indices[0] for indices in indices_by_tile]],
            "entries": fragments,
        }
    )


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _merge_partial_sums(
    reports: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    reports = reports.sort_by("sender")
    positions = _unpack_column(reports["places"], np.int32)
    partials = _unpack_column(reports["term_sums"], float).reshape(-1, 3)
    unique_positions = np.flatnonzero(np.bincount(positions))
    term_sums = np.column_stack(
        [np.bincount(positions, column)[unique_positions] for column in partials.T]
    )
    keys, key_indices = np.unique(
        _unpack_column(reports["keys"], np.int64), return_inverse=True
    )
    return (
        np.int32(unique_positions),
        term_sums,
        keys,
        np.bincount(key_indices, _unpack_column(reports["sums"], float)),
    )


def _build_sums_table(rows: list[tuple]) -> pa.Table:
    groups, senders, *vectors = zip(*rows)
    columns = [
        np.int32(groups),
        np.int32(senders),
        *([vector.tobytes() for vector in column] for column in vectors),
    ]
    return pa.table(columns, ["group", "sender", "places", "term_sums", "keys", "sums"])


def _unpack_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
