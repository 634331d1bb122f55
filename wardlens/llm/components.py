"""Connected components by recursive graph contraction.

Edges are partitioned into blocks of bounded size, and each task contracts the components in its block to star graphs.
Nodes that appear in several blocks connect their local roots, producing a much smaller graph. This repeats until the
remaining edges fit in one block. Roots are chosen at random, so even a long chain needs few levels of recursion.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.storage import Store, broadcast_if_small, scratch, store

EDGE_SCHEMA = "left long, right long"
BLOCK_EDGES = 500_000


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each connected ``node`` with its component's ``root`` and minimum ``first`` value.

    ``edges`` has the long columns ``left`` and ``right``. ``nodes`` maps each ``node`` to an orderable ``first`` value.
    """
    with scratch(edges.sparkSession) as materialise:
        roots = _find_roots(materialise(_distinct(edges)), materialise, level=0)
        members = materialise(
            nodes.select("node", "first").join(broadcast_if_small(roots), "node")
        )
        component_minima = materialise(
            members.groupBy("root").agg(F.min("first").alias("first"))
        )
        return store(
            members.drop("first").join(broadcast_if_small(component_minima), "root")
        )


def spanning_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return a minimal set of edges with the same connectivity as the input edges."""
    nodes, roots = _union_find(left, right)
    return pa.record_batch(
        {"left": roots[nodes != roots], "right": nodes[nodes != roots]}
    )


def _find_roots(edges: DataFrame, materialise: Store, level: int) -> DataFrame:
    n_blocks = math.ceil(2 * edges.count() / BLOCK_EDGES)
    if n_blocks <= 1:
        return materialise(_build_local_stars(edges.coalesce(1), level))
    # Range partitioning co-locates a node's edges but can still split those of a high-degree node.
    symmetric_edges = edges.union(edges.select("right", "left"))
    stars = materialise(
        _build_local_stars(
            symmetric_edges.repartitionByRange(
                n_blocks, "left", "right"
            ).sortWithinPartitions("left"),
            level,
        )
    )
    parents = materialise(stars.groupBy("node").agg(F.min("root").alias("parent")))
    root_edges = stars.join(broadcast_if_small(parents), "node").select(
        F.col("root").alias("left"), F.col("parent").alias("right")
    )
    parent_roots = _find_roots(
        materialise(_distinct(root_edges)), materialise, level + 1
    ).withColumnRenamed("node", "parent")
    root = F.coalesce("root", "parent").alias("root")
    return materialise(
        parents.join(broadcast_if_small(parent_roots), "parent", "left").select(
            "node", root
        )
    )


def _build_local_stars(edges: DataFrame, level: int) -> DataFrame:
    """Map each ``node`` to its local ``root`` in each block. Multiplying by an odd number permutes the id order."""
    multiplier = random.Random(level).getrandbits(64) | 1
    multiplier, inverse = np.array(
        [multiplier, pow(multiplier, -1, 1 << 64)], np.uint64
    ).view(np.int64)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            nodes, roots = _union_find(
                block["left"].to_numpy() * multiplier,
                block["right"].to_numpy() * multiplier,
            )
            yield pa.record_batch({"node": nodes * inverse, "root": roots * inverse})

    return edges.mapInArrow(contract_partition, "node long, root long")


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_edges := n_edges + len(batch)) >= BLOCK_EDGES:
            yield pa.Table.from_batches(buffer)
            buffer, n_edges = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _union_find(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the given edges and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def _distinct(edges: DataFrame) -> DataFrame:
    endpoints = F.least("left", "right").alias("left"), F.greatest(
        "left", "right"
    ).alias("right")
    return edges.where(F.col("left") != F.col("right")).select(*endpoints).distinct()
