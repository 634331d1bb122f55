"""Embedding deduplication using sorted random-projection LSH (Charikar, 2002; Ravichandran, Pantel and Hovy, 2005).

Each pass computes a 64-bit hash per vector, one bit per random hyperplane, and sorts the vectors by hash. Similar
vectors share long prefixes, so each is compared only with a sliding window of its successors. Verified pairs from
all passes are merged into connected components.

A large cluster of near-duplicates can exceed any window. It still forms a single component, within which
``vector_links`` then counts every matching pair.

Vectors that are similar but below the threshold can also overflow a window and separate a matching pair. Vectors that
share a hash prefix in a pass form a *bucket* (the ``run`` column), and buckets larger than the window are *hot*.
Vectors in hot buckets get extra passes: they are regrouped into large buckets, with a prefix length chosen from how
densely they cluster, and ``centred_search`` makes many mean-centred passes over each bucket. This gives a lower bound
on recall regardless of the data distribution, at the cost of only a few extra shuffles of those vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.centred_search import MISS_PROBABILITY, CentredSearch
from wardlens.llm.components import EDGE_SCHEMA, connected_components, spanning_edges
from wardlens.llm.storage import Store, broadcast_if_small, scratch, store
from wardlens.llm.tiles import pack_tiles, tile_pairs
from wardlens.llm.vector_links import (
    group_indices_by_length,
    count_links,
    to_normalised_matrix,
)
from wardlens.operators.ordering import OrderedGroups, position
from wardlens.operators.partitioning import get_shuffle_partitions

HASH_BITS = 64
BLOCK_VECTORS = 512
# Each pass shuffles every vector once. The shuffle files of a job are freed before the next one starts.
PASSES_PER_JOB = 16
# Approximate total number of vector elements in each tile of a hot bucket.
TILE_VALUES = 1 << 21


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    window: int = 128,
    passes: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each input row of ``vec_id`` and ``embedding``.

    Two vectors match only if their double-precision cosine similarity is at least ``threshold``. ``component_id`` is
    the smallest id in the connected component, and that row is ``kept``. A match can be missed only if no pass connects
    the pair, directly or transitively. ``passes`` defaults to the result of ``estimate_required_passes``.

    Vectors that are null, empty or zero, or contain a null or non-finite value, never match, nor do vectors of
    different lengths. Identical vectors, including duplicate rows, are compared once and all match each other. Rows
    that share an id each get a result, and a row with a null id is kept only if all ids in its component are null.
    Extra columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1 or window < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the window at least 1"
        )
    input_df = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector")
    )
    is_valid = _is_finite_nonzero(F.col("vector"))
    with scratch(input_df.sparkSession) as materialise:
        vectors = materialise(
            input_df.where(is_valid)
            .groupBy("vector")
            .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        n_vectors = vectors.count()
        job_seeds = _seeds_per_job(
            (seed,), passes or estimate_required_passes(n_vectors, threshold, window)
        )
        hashes = [materialise(_hash_vectors(vectors, seeds)) for seeds in job_seeds]
        edges = [
            materialise(
                _window_edges(_rank_by_hash(hashed), vectors, threshold, window)
            )
            for hashed in hashes
        ]
        components = connected_components(reduce(DataFrame.union, edges), vectors)

        job_buckets = (
            _assign_buckets(
                hashed, components, math.floor(_prefix_bits(n_vectors, window))
            )
            for hashed in hashes
        )
        hot_nodes = (
            df.join(
                broadcast_if_small(materialise(_find_mixed_buckets(df, window + 2))),
                "run",
            ).select("node")
            for df in job_buckets
        )
        hot_vectors = materialise(
            vectors.join(
                reduce(DataFrame.union, hot_nodes).distinct(), "node", "left_semi"
            )
        )
        if not hot_vectors.isEmpty():
            missed_edges = reduce(
                DataFrame.union,
                _hot_bucket_edges(
                    hot_vectors, components, threshold, seed, materialise
                ),
            )
            if not missed_edges.isEmpty():
                components = connected_components(
                    missed_edges.union(components.select("root", "node")), vectors
                )

        members = materialise(
            vectors.drop("first").join(broadcast_if_small(components), "node")
        )
        component_ids = components.select("node", F.col("first").alias("component_id"))
        link_counts = count_links(members, threshold, materialise).join(
            component_ids, "node"
        )
        results = store(
            vectors.join(link_counts, "node", "left").select(
                "vector",
                (F.coalesce("n_others", F.lit(0)) + F.col("copies") - 1).alias(
                    "n_links"
                ),
                F.coalesce("component_id", "first").alias("component_id"),
            )
        )
    invalid_df = input_df.where(~is_valid).select(
        "vec_id", F.lit(0).alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return (
        input_df.where(is_valid)
        .join(results, "vector")
        .select(invalid_df.columns)
        .union(invalid_df)
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def estimate_required_passes(
    n_vectors: int, threshold: float, window: int, recall: float = 1 - MISS_PROBABILITY
) -> int:
    """Estimate the passes needed for a pair exactly at ``threshold`` to share a bucket with probability >= ``recall``.

    The pair is then found if the bucket fits in a window; otherwise it goes through the hot-bucket search.
    """
    return (
        1
        if n_vectors <= window + 1
        else _required_passes_for_prefix(
            _prefix_bits(n_vectors, window), threshold, 1 - recall
        )
    )


def _required_passes_for_prefix(
    n_bits: float, threshold: float, miss_prob: float = MISS_PROBABILITY
) -> int:
    collision_prob = (1 - math.acos(threshold) / math.pi) ** n_bits
    return (
        math.ceil(math.log(miss_prob) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    )


def _seeds_per_job(seed: tuple[int, ...], n_passes: int) -> list[list[tuple]]:
    """Return one seed per pass, grouped by job."""
    seeds = [(*seed, pass_index) for pass_index in range(n_passes)]
    return [
        seeds[start : start + PASSES_PER_JOB]
        for start in range(0, n_passes, PASSES_PER_JOB)
    ]


def _prefix_bits(n_vectors: int, window: int) -> float:
    """Return the prefix length (at least 1) at which a bucket of uniformly distributed vectors fills half a window."""
    return math.log2(2 * max(n_vectors, window) / window)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return F.coalesce(
        is_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def _hash_vectors(vectors: DataFrame, seeds: list[tuple]) -> DataFrame:
    """Compute a ``hash`` per ``node`` and ``pass``, along with the vector's ``length`` and a tie-breaker, ``tie``."""

    @F.arrow_udf("array<long>")
    def compute_hashes(column: pa.Array) -> pa.Array:
        hashes = np.zeros((len(column), len(seeds)), np.int64)
        for indices in group_indices_by_length(column):
            unit_vectors = to_normalised_matrix(column.take(indices))
            planes = [
                np.random.default_rng(seed).standard_normal(
                    (unit_vectors.shape[1], HASH_BITS)
                )
                for seed in seeds
            ]
            hashes[indices] = np.packbits(
                unit_vectors @ np.hstack(planes) > 0, axis=1
            ).view(">i8")
        return pa.ListArray.from_arrays(
            np.arange(0, hashes.size + 1, len(seeds)), hashes.ravel()
        )

    metadata_columns = (
        F.size("vector").alias("length"),
        F.xxhash64("vector").alias("tie"),
        "node",
    )
    return vectors.select(
        *metadata_columns, F.posexplode(compute_hashes("vector")).alias("pass", "hash")
    )


def _rank_by_hash(hashed: DataFrame) -> DataFrame:
    """Assign each ``node`` a 1-based ``position`` in hash order, partitioned by ``pass`` and ``length``."""
    return (
        OrderedGroups.of(hashed, ["pass", "length"], ["hash", "tie", "node"])
        .add(position=position())
        .rows()
    )


def _window_edges(
    ranked: DataFrame, vectors: DataFrame, threshold: float, window: int
) -> DataFrame:
    """Compare vectors within ``window`` positions of each other. Blocks overlap so that no window is truncated."""

    def compare_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        unit_vectors = to_normalised_matrix(block["vector"].combine_chunks())
        nodes = block["node"].to_numpy()
        left, right = np.nonzero(unit_vectors @ unit_vectors.T >= threshold)
        in_window = (left < right) & (right <= left + window)
        return pa.table(spanning_edges(nodes[left[in_window]], nodes[right[in_window]]))

    first_block, last_block = (
        F.floor((F.col("position") + offset) / max(BLOCK_VECTORS, window))
        for offset in (0, window)
    )
    return (
        ranked.select(
            "pass",
            "length",
            "node",
            "position",
            F.explode(F.sequence(first_block, last_block)).alias("block"),
        )
        .join(vectors.select("node", "vector"), "node")
        .repartition(get_shuffle_partitions(vectors), "pass", "length", "block")
        .groupBy("pass", "length", "block")
        .applyInArrow(compare_block, EDGE_SCHEMA)
    )


def _assign_buckets(hashed: DataFrame, components: DataFrame, n_bits: int) -> DataFrame:
    """Return each ``node``'s bucket (``run``) per pass and its current component ``root``, which may be itself."""
    bucket = F.struct(
        "pass",
        "length",
        (F.shiftrightunsigned("hash", HASH_BITS - n_bits) * min(n_bits, 1)).alias(
            "prefix"
        ),
    )
    with_roots = hashed.join(broadcast_if_small(components), "node", "left")
    return with_roots.select(
        bucket.alias("run"), "node", F.coalesce("root", "node").alias("root")
    )


def _find_mixed_buckets(buckets: DataFrame, min_size: int = 2) -> DataFrame:
    """Return multi-component buckets with their ``size``, ``largest`` component's root and ``n_others`` outside it."""
    return (
        buckets.groupBy("run", "root")
        .count()
        .groupBy("run")
        .agg(
            F.sum("count").alias("size"),
            F.max(F.struct("count", "root")).alias("largest"),
        )
        .selectExpr(
            "run", "size", "largest.root AS largest", "size - largest.count AS n_others"
        )
        .where((F.col("size") >= min_size) & (F.col("n_others") > 0))
    )


def _hot_bucket_edges(
    hot_vectors: DataFrame,
    components: DataFrame,
    threshold: float,
    seed: int,
    materialise: Store,
) -> Iterator[DataFrame]:
    """Yield, for each job, the edges between component roots found by matching vectors from hot buckets."""
    n_bits = _choose_prefix_length(
        materialise(_hash_vectors(hot_vectors, [(seed, 1, 1)])), components, threshold
    )
    for seeds in _seeds_per_job(
        (seed, 2, 2), _required_passes_for_prefix(n_bits, threshold)
    ):
        buckets = materialise(
            _assign_buckets(_hash_vectors(hot_vectors, seeds), components, n_bits)
        )
        with scratch(hot_vectors.sparkSession) as materialise_temp:
            yield materialise(
                _bucket_edges(
                    buckets,
                    materialise_temp(_find_mixed_buckets(buckets)),
                    hot_vectors,
                    threshold,
                    materialise_temp,
                )
            )


def _choose_prefix_length(
    trial_hashes: DataFrame, components: DataFrame, threshold: float
) -> int:
    """Choose the prefix length that shuffles the fewest vectors, estimated from one trial pass.

    A longer prefix needs more passes, but a bucket that spans several tiles is shuffled again for each tile.
    """
    n_shuffled = F.col("size") * F.ceil(F.col("n_others") / _tile_size(F.col("run")))
    costs = {}
    n_bits = 0
    n_vectors = trial_hashes.count()
    while n_bits < HASH_BITS and _required_passes_for_prefix(n_bits, threshold) < min(
        costs.values(), default=math.inf
    ):
        shuffles_per_vector = (
            _find_mixed_buckets(_assign_buckets(trial_hashes, components, n_bits))
            .agg(F.sum(n_shuffled))
            .first()[0]
            or 0
        ) / n_vectors
        costs[n_bits] = (
            _required_passes_for_prefix(n_bits, threshold) * shuffles_per_vector
        )
        n_bits += math.ceil(math.log2(max(shuffles_per_vector, 2)))
    return min(costs, key=costs.get)


def _tile_size(run: Column) -> Column:
    return F.ceil(TILE_VALUES / (run["length"] + 1))


def _bucket_edges(
    buckets: DataFrame,
    mixed_buckets: DataFrame,
    vectors: DataFrame,
    threshold: float,
    materialise: Store,
) -> DataFrame:
    """Return edges between the roots of components that have matching vectors in one of the ``mixed_buckets``.

    A component large enough to fill its own tiles is not compared with itself, so a large cluster of near-duplicates
    is compared only with the other vectors in its bucket.
    """

    def build_group_key(is_separate: Column) -> Column:
        return F.struct("run", is_separate.alias("is_apart"))

    def search_tile_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _tile_edges(tile.values, other.values, threshold)
                for tile, other in zip(*batch.columns)
            )

    members = buckets.join(broadcast_if_small(mixed_buckets), "run").join(
        vectors.select("node", "vector"), "node"
    )
    exceeds_tile = F.col("size") - F.col("n_others") > _tile_size(F.col("run"))
    grouped = members.select(
        build_group_key(exceeds_tile & (F.col("root") == F.col("largest"))),
        F.struct("root", "vector"),
    )
    tiles = pack_tiles(
        grouped.toDF("group", "member"), materialise, _tile_size(F.col("group.run"))
    )
    group_pairs = (
        mixed_buckets.where(exceeds_tile)
        .select(build_group_key(F.lit(False)), build_group_key(F.lit(True)))
        .toDF("group", "other_group")
    )
    return tile_pairs(
        tiles, group_pairs, materialise, tiles.where(~F.col("group.is_apart"))
    ).mapInArrow(search_tile_pairs, EDGE_SCHEMA)


def _tile_edges(
    tile: pa.StructArray, other: pa.StructArray | None, threshold: float
) -> pa.RecordBatch:
    """Find edges in a tile or tile pair. Order and seed are derived from the vectors, so retries are deterministic."""
    members = tile if other is None else pa.concat_arrays([tile, other.cast(tile.type)])
    unit_vectors = to_normalised_matrix(members.field("vector"))
    roots = members.field("root").to_numpy()
    order = np.lexsort(unit_vectors.T)
    return CentredSearch(
        unit_vectors[order], roots[order], threshold, seed=len(unit_vectors)
    ).edges()
