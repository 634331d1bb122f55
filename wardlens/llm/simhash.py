"""Near-duplicate detection with SimHash (Charikar, 2002) and deletion variants (Zhang et al., 2013).

When split into ``k // 2 + 1`` segments, two fingerprints within Hamming distance k have a segment that differs by at
most one bit. Such segments are either equal or share a *variant*: the segment with one bit replaced by a wildcard.

Variants are generated per distinct segment value, not per document. At most two rows therefore share a variant,
regardless of the number of duplicates and near duplicates, so the join on variants has no hot keys.

A *hot group* is a segment value shared by thousands of distinct fingerprints, which would take quadratic time to
compare. Any partitioning of the bits finds every match, so the members of hot groups are searched again with a
different partitioning that spreads them across groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.batches import split_batches_by_bytes, replace_text_column
from wardlens.llm.components import EDGE_SCHEMA, connected_components, spanning_edges
from wardlens.llm.corpus import IDENTITY_COLUMNS, IDENTITY_SCHEMA, select_text_bytes
from wardlens.llm.storage import (
    Store,
    broadcast_if_small,
    scratch,
    hint_shuffle_join,
    store,
)
from wardlens.llm.tiles import pack_tiles, tile_pairs
from wardlens.llm.words import shingle_hashes

FINGERPRINT_BITS = 64
# A segment value with more than this many tiles of fingerprints is a hot group.
CROWD_TILES = 8
# Up to this many comparisons, prefiltering a tile pair in Spark is cheaper than sending it to NumPy.
SCREENED_PAIRS = 1024


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's ``fingerprint``, ``component_id`` and a ``kept`` flag marking one row per group.

    Fingerprints match if their Hamming distance is at most ``max_distance``, and no match is missed. Each group is a
    connected component of matches, identified by its smallest id, whose row is kept.

    Null, empty and blank texts have fingerprint 0 and are matched as usual; long texts are not truncated. Null ids
    sort last, so ``component_id`` is null only if all ids in the group are null. Ties on id are broken by
    ``text_hash``, and at most one copy of a duplicate row is kept. Extra columns are ignored, and empty input
    returns no rows.
    """
    return group_fingerprints(
        compute_fingerprints(documents, shingle_words), max_distance
    )


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute each document's SimHash ``fingerprint``: a long of the bits set in over half of its shingle hashes."""

    def compute_simhash(text: bytes) -> int:
        bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
        n_shingles = 0
        for hashes in shingle_hashes(text, shingle_words):
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, FINGERPRINT_BITS)
                .sum(axis=0, dtype=np.int32)
            )
            n_shingles += len(hashes)
        return np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0]

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            yield replace_text_column(
                batch,
                fingerprint=np.fromiter(
                    map(compute_simhash, batch["text"].to_pylist()), np.int64
                ),
            )

    return select_text_bytes(documents).mapInArrow(
        fingerprint_batches, f"{IDENTITY_SCHEMA}, fingerprint long"
    )


def group_fingerprints(df: DataFrame, max_distance: int = 3) -> DataFrame:
    """Group the output of ``compute_fingerprints`` as described in ``find_near_duplicate_groups``."""
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS - 1} bits")
    df = store(
        df.select(
            *IDENTITY_COLUMNS,
            "fingerprint",
            F.monotonically_increasing_id().alias("row"),
        )
    )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("lacks_id"), *IDENTITY_COLUMNS, "row"
    )
    with scratch(df.sparkSession) as materialize:
        nodes = materialize(
            df.groupBy(F.col("fingerprint").alias("node")).agg(
                F.min(sort_key).alias("first")
            )
        )
        components = connected_components(
            _build_edges(nodes, max_distance, materialize), nodes
        )
        representatives = store(
            nodes.withColumnRenamed("first", "own")
            .join(hint_shuffle_join(components), "node", "left")
            .select(
                F.col("node").alias("fingerprint"),
                F.coalesce("first", "own").alias("first"),
            )
        )
    return df.join(hint_shuffle_join(representatives), "fingerprint").select(
        *IDENTITY_COLUMNS,
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("kept"),
    )


def _build_edges(
    nodes: DataFrame,
    max_distance: int,
    materialize: Store,
    depth: int = 0,
    previous_cost: float = math.inf,
) -> DataFrame:
    """Build edges with the same connected components as the full set of matches between distinct fingerprints.

    Candidates within or between hot groups are deferred to the next ``depth``, which partitions the bits differently.
    If a level fails to halve the cost of the hot groups, for example when a large distance leaves few bits per
    segment, they are compared like any other group.
    """
    segments = _partition_bits(max_distance // 2 + 1, depth)
    segment_keys = [
        _segment_struct(F.lit(i), F.col("node").bitwiseAND(sum(masks)))
        for i, masks in enumerate(segments)
    ]
    tiles = pack_tiles(
        nodes.select(
            F.explode(F.array(*segment_keys)).alias("group"),
            F.col("node").alias("member"),
        ),
        materialize,
    )
    neighbours = _find_neighbour_groups(tiles, segments)
    hot_groups = (
        tiles.where(F.col("tile") >= CROWD_TILES)
        .groupBy("group")
        .agg((F.max("tile") + 1).alias("n_tiles"))
    )
    cost = hot_groups.agg(F.sum(F.pow("n_tiles", 2))).first()[0]
    if not cost or 2 * cost > previous_cost:
        return _verified(tile_pairs(tiles, neighbours, materialize), max_distance)

    hot_groups = broadcast_if_small(materialize(hot_groups))
    neighbours_to_compare = (
        neighbours.join(hot_groups, "group", "left")
        .join(hot_groups.toDF("other_group", "n_other_tiles"), "other_group", "left")
        .where(F.col("n_tiles").isNull() | F.col("n_other_tiles").isNull())
        .select(neighbours.columns)
    )
    pairs = tile_pairs(
        tiles,
        neighbours_to_compare,
        materialize,
        within=tiles.join(hot_groups, "group", "left_anti"),
    )
    deferred_nodes = materialize(
        tiles.join(hot_groups, "group", "left_semi")
        .select(F.explode("members").alias("node"))
        .distinct()
    )
    return _verified(pairs, max_distance).union(
        _build_edges(deferred_nodes, max_distance, materialize, depth + 1, cost)
    )


def _partition_bits(n_segments: int, seed: int) -> list[list[int]]:
    """Return each segment's single-bit masks: consecutive bits for seed 0, otherwise a seeded random permutation."""
    bit_positions = (
        np.random.default_rng(seed).permutation(FINGERPRINT_BITS)
        if seed
        else np.arange(FINGERPRINT_BITS)
    )
    return [
        masks.tolist()
        for masks in np.array_split(np.int64(1) << bit_positions, n_segments)
    ]


def _find_neighbour_groups(tiles: DataFrame, segments: list[list[int]]) -> DataFrame:
    """Find (``group``, ``other_group``) pairs whose segment values share a variant, i.e. differ by one bit."""
    wildcards = F.array(
        *(F.array(*(F.lit(mask).cast("long") for mask in masks)) for masks in segments)
    )
    variants = (
        tiles.select("group")
        .distinct()
        .select(
            "group.*", F.explode(wildcards[F.col("group.segment")]).alias("wildcard")
        )
        .withColumn("variant", F.col("value").bitwiseOR(F.col("wildcard")))
    )
    with_bit = variants.where("variant = value").select("wildcard", "variant")
    without_bit = variants.where("variant != value").select(
        "segment", "wildcard", "variant"
    )
    return without_bit.join(
        hint_shuffle_join(with_bit), ["wildcard", "variant"]
    ).select(
        _segment_struct(
            F.col("segment"), F.col("variant").bitwiseXOR(F.col("wildcard"))
        ).alias("group"),
        _segment_struct(F.col("segment"), F.col("variant")).alias("other_group"),
    )


def _verified(pairs: DataFrame, max_distance: int) -> DataFrame:
    """Verify candidate tile pairs by Hamming distance and return a spanning forest of each pair's matches.

    Most candidates are false positives and are filtered out in Spark before reaching NumPy.
    """

    def has_match(member: Column) -> Column:
        others = F.coalesce("others", "members")
        return F.exists(
            others,
            lambda other: F.bit_count(member.bitwiseXOR(other)).between(
                1, max_distance
            ),
        )

    def build_spanning_forest(
        members: np.ndarray, others: np.ndarray | None
    ) -> pa.RecordBatch:
        others = members if others is None else others
        left, right = np.nonzero(
            np.bitwise_count((members[:, None] ^ others).view(np.uint64))
            <= max_distance
        )
        return spanning_edges(members[left], others[right])

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.concat_batches(
                list(
                    map(
                        build_spanning_forest,
                        *(column.to_numpy(zero_copy_only=False) for column in batch),
                    )
                )
            )

    is_large = (
        F.size("members") * F.size(F.coalesce("others", "members")) > SCREENED_PAIRS
    )
    return pairs.where(is_large | F.exists("members", has_match)).mapInArrow(
        verify_batches, EDGE_SCHEMA
    )


def _segment_struct(segment_index: Column, value: Column) -> Column:
    return F.struct(segment_index.alias("segment"), value.alias("value"))
