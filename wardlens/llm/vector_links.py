"""Exact link counts within components of similar vectors, without materialising a row per link.

A large component is bucketed into *shells* by each vector's angle to the centroid. By the triangle inequality, two
vectors always link if their angles sum to less than the threshold angle, and never link if they differ by more. Such
shell pairs are counted in bulk or pruned, and the rest are compared tile by tile. A dense cluster of near duplicates
therefore takes linear time, and is compared only with the surrounding vectors that lie near the threshold angle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.storage import Store, broadcast_if_small
from wardlens.llm.tiles import pack_tiles, tile_pairs

MIN_LARGE_COMPONENT_SIZE = 64
SHELLS_PER_ANGLE = 8
# Safety margin in radians, so that rounding errors cannot misclassify a shell pair.
_MARGIN = 1e-5


def count_links(members: DataFrame, threshold: float, store: Store) -> DataFrame:
    """For each ``node``, sum the ``copies`` of the other vectors it links to under its ``root`` into ``n_others``."""
    max_angle = math.acos(threshold)
    shell_width = max(max_angle - 2 * _MARGIN, _MARGIN) / SHELLS_PER_ANGLE
    max_offset = math.floor((max_angle + _MARGIN) / shell_width) + 1
    members = store(_with_shell(members, shell_width, store))

    def is_fully_linked(index: Column, other: Column) -> Column:
        return F.coalesce(
            (index + other + 2) * shell_width <= max_angle - _MARGIN, F.lit(False)
        )

    shell = F.col("shell")
    other_shell = F.col("other_shell")
    shell_sizes = store(
        members.where(shell.isNotNull())
        .groupBy("root", "shell")
        .agg(F.sum("copies").alias("size"))
    )
    candidates = shell_sizes.select(
        "root",
        "shell",
        F.explode(F.sequence(shell - max_offset, shell + max_offset)).alias(
            "other_shell"
        ),
    )
    shell_pairs = candidates.join(
        shell_sizes.toDF("root", "other_shell", "size"), ["root", "other_shell"]
    )

    linked_totals = store(
        shell_pairs.where(is_fully_linked(shell, other_shell))
        .groupBy("root", "shell")
        .agg(F.sum("size").alias("n"))
    )
    self_count = F.when(is_fully_linked(shell, shell), F.col("copies")).otherwise(0)
    bulk_counts = members.join(
        broadcast_if_small(linked_totals), ["root", "shell"]
    ).select("node", (F.col("n") - self_count).alias("n"))

    member = F.struct("node", "copies", "vector").alias("member")
    tiles = pack_tiles(members.select(_shell_key(shell).alias("group"), member), store)
    unresolved_pairs = shell_pairs.where(
        (shell < other_shell) & ~is_fully_linked(shell, other_shell)
    )
    neighbours = unresolved_pairs.select(
        _shell_key(shell).alias("group"), _shell_key(other_shell).alias("other_group")
    )
    self_join_tiles = tiles.where(
        ~is_fully_linked(F.col("group.shell"), F.col("group.shell"))
    )
    pairs = tile_pairs(tiles, neighbours, store, self_join_tiles)

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (
                _count_tile_links(tile.values, other.values, threshold)
                for tile, other in zip(*batch.columns)
            )
            nodes, n_links = map(np.concatenate, zip(*counts))
            yield pa.record_batch({"node": nodes, "n": n_links})

    pairwise_counts = pairs.mapInArrow(compare_tiles, "node long, n long")
    return (
        bulk_counts.union(pairwise_counts)
        .groupBy("node")
        .agg(F.sum("n").alias("n_others"))
    )


def group_indices_by_length(vectors: pa.Array) -> Iterator[np.ndarray]:
    """Return the row indices for each distinct vector length."""
    lengths = vectors.value_lengths().to_numpy()
    return (np.flatnonzero(lengths == length) for length in np.unique(lengths))


def to_normalised_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to L2-normalised float64 rows. Rows are scaled first to avoid overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    with np.errstate(invalid="ignore"):
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _with_shell(members: DataFrame, shell_width: float, store: Store) -> DataFrame:
    """Add ``shell``, the angle to the component's centroid divided by ``shell_width`` and rounded down.

    It is null if the component is small or has no centroid. The counts are correct for any choice of centre. The mean
    is used because it falls inside a dense cluster, once vectors are scaled so that large magnitudes do not dominate.
    """
    scale = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    large_components = store(
        members.groupBy("root")
        .count()
        .where(F.col("count") >= MIN_LARGE_COMPONENT_SIZE)
        .select("root")
    )
    centroids = store(
        members.join(broadcast_if_small(large_components), "root", "left_semi")
        .withColumn("scale", scale)
        .select("root", "scale", F.posexplode("vector").alias("axis", "value"))
        .groupBy("root", "axis")
        .agg(F.avg(F.col("value") / F.col("scale")).alias("value"))
        .groupBy("root")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "value")))["value"].alias(
                "centre"
            )
        )
    )

    @F.arrow_udf("long")
    def assign_shell(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        cosines = np.full(len(vectors), np.nan)
        has_centroid = centroids.is_valid().to_numpy(zero_copy_only=False)
        for rows in group_indices_by_length(vectors):
            if len(rows := rows[has_centroid[rows]]):
                cosines[rows] = (
                    to_normalised_matrix(vectors.take(rows))
                    * to_normalised_matrix(centroids.take(rows))
                ).sum(axis=1)
        return pa.array(
            np.floor(np.arccos(cosines.clip(-1, 1)) / shell_width),
            mask=np.isnan(cosines),
        ).cast(pa.int64())

    return members.join(centroids, "root", "left").select(
        *members.columns, assign_shell("vector", "centre").alias("shell")
    )


def _count_tile_links(
    tile: pa.StructArray, other: pa.StructArray | None, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes and their link counts between two tiles, or within ``tile`` if ``other`` is None."""
    members = tile if other is None else pa.concat_arrays([tile, other.cast(tile.type)])
    nodes = members.field("node").to_numpy()
    copies = members.field("copies").to_numpy()
    unit_vectors = to_normalised_matrix(members.field("vector"))
    if other is None:
        links = np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
        return nodes, (links | links.T) @ copies
    links = unit_vectors[: len(tile)] @ unit_vectors[len(tile) :].T >= threshold
    return nodes, np.concatenate(
        [links @ copies[len(tile) :], copies[: len(tile)] @ links]
    )


def _shell_key(shell: Column) -> Column:
    return F.struct("root", shell.alias("shell"))
