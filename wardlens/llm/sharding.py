"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many *virtual nodes* on a 64-bit hash ring, and the hash range that ends at a node is its
*arc*. A row starts at the node of its key's arc and probes clockwise until it finds a shard with spare capacity.

All rows in an arc share a probe sequence, so the allocation is computed from per-arc row counts, whose number is
independent of the data size. It maps rank ranges within each arc to shards, and Spark ranks the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.storage import store
from wardlens.operators.joins import broadcast_if_small
from wardlens.operators.ordering import OrderedGroups, position
from wardlens.session import apply_default_settings, create_local_dataframe

MAX_RING_NODES = 1 << 20
LANE_ROWS = 20_000


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 256,
    tie: str = "text",
) -> DataFrame:
    """Return each row as a ``document`` struct with its ``shard`` and ``slot``, a contiguous 0-based index per shard.

    No shard holds more than ``1 + slack`` times the mean row count, rounded up. With no slack, shard sizes differ by
    at most one. More slack and more virtual nodes mean fewer reassignments when shards or rows are added.

    Rows with the same ``key`` are co-located while capacity allows, and the hash of ``doc_id`` decides which of them
    overflow. Null is treated as a regular key. Rows with the same id are ordered by the hash of the ``tie`` column,
    and duplicate rows each get their own slot. Null, empty and long texts pass through unchanged, as do extra
    columns, which are nested in ``document`` to avoid name collisions. Empty input returns no rows.
    """
    if not 0 < n_shards <= n_shards * virtual_nodes <= MAX_RING_NODES or slack < 0:
        raise ValueError(
            f"A ring takes 1 to {MAX_RING_NODES} virtual nodes in all, and no negative slack"
        )
    spark = apply_default_settings(df.sparkSession)
    node_hashes, node_shards = ring(n_shards, virtual_nodes)
    hashed = df.select(
        F.struct("*").alias("document"),
        F.xxhash64(key).alias("point"),
        F.xxhash64("doc_id", F.lit(1)).alias("turn"),
    )
    with_arcs = _with_arc(hashed, node_hashes)
    arc_counts = dict(with_arcs.groupBy("arc").count().collect())

    allocations: dict[int, list] = {arc: [] for arc in arc_counts}
    for arc, *allocation in allocate_arcs_to_shards(
        arc_counts,
        node_shards,
        compute_shard_capacities(sum(arc_counts.values()), n_shards, slack),
    ):
        allocations[arc].append(tuple(allocation))
    # Every allocation exhausts an arc or fills a shard, so both lookup tables are bounded by the ring size.
    bucket_counts_df = create_local_dataframe(
        spark,
        [(arc, math.ceil(n / LANE_ROWS)) for arc, n in arc_counts.items()],
        "arc int, n_lanes long",
    )
    allocations_df = create_local_dataframe(
        spark,
        allocations.items(),
        "arc int, legs array<struct<rank: long, shard: int, slot: long>>",
    )

    allocation = F.element_at(
        F.filter("legs", lambda x: x["rank"] <= F.col("rank")), -1
    )
    return (
        _with_rank(with_arcs.join(F.broadcast(bucket_counts_df), "arc"), tie)
        .join(F.broadcast(allocations_df), "arc")
        .withColumn("leg", allocation)
        .select(
            "document",
            "leg.shard",
            (F.col("leg.slot") + F.col("rank") - F.col("leg.rank")).alias("slot"),
        )
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet partitioned by shard, with a range of slots in each file."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def ring(n_shards: int, virtual_nodes: int) -> tuple[list[int], list[int]]:
    """Build the hash ring and return the virtual nodes' signed hashes and their shards, in clockwise order."""
    nodes = sorted(
        (xxhash.xxh64_intdigest(f"{shard}/{node}".encode()) - (1 << 63), shard)
        for shard in range(n_shards)
        for node in range(virtual_nodes)
    )
    return [node_hash for node_hash, _ in nodes], [shard for _, shard in nodes]


def compute_shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    """Split a total capacity of ``1 + slack`` times ``n_rows`` across the shards as evenly as possible."""
    base_capacity, remainder = divmod(n_rows + math.floor(n_rows * slack), n_shards)
    return [base_capacity + (shard < remainder) for shard in range(n_shards)]


def allocate_arcs_to_shards(
    arc_counts: dict[int, int], node_shards: list[int], capacities: list[int]
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (arc, first rank, shard, first slot) allocations that assign every arc's rows to shards.

    All arcs advance one node per round, so overflow rows never displace a row from its primary shard.
    """
    shard_sizes, next_ranks, step = (
        [0] * len(capacities),
        dict.fromkeys(sorted(arc_counts), 0),
        0,
    )
    while next_ranks:
        for arc, rank in next_ranks.items():
            shard = node_shards[(arc + step) % len(node_shards)]
            if n_rows := min(
                arc_counts[arc] - rank, capacities[shard] - shard_sizes[shard]
            ):
                yield arc, rank, shard, shard_sizes[shard]
                next_ranks[arc] += n_rows
                shard_sizes[shard] += n_rows
        next_ranks, step = {
            arc: rank for arc, rank in next_ranks.items() if rank < arc_counts[arc]
        }, step + 1


def _with_arc(df: DataFrame, node_hashes: list[int]) -> DataFrame:
    """Add the ``arc`` containing each ``point``. Its top bits select a ring sector, which holds about one node."""
    sector_bits = len(node_hashes).bit_length()
    sectors = np.arange(-(1 << sector_bits - 1), 1 << sector_bits - 1)
    offsets = np.append(
        np.searchsorted(node_hashes, sectors << 64 - sector_bits), len(node_hashes)
    ).astype(np.int32)
    sector_lookup = pa.table(
        {
            "sector": sectors,
            "first": offsets[:-1],
            "nodes": pa.ListArray.from_arrays(offsets, node_hashes),
        }
    )
    n_preceding = F.size(F.filter("nodes", lambda node: node < F.col("point")))
    return (
        df.withColumn("sector", F.shiftright("point", 64 - sector_bits))
        .join(F.broadcast(df.sparkSession.createDataFrame(sector_lookup)), "sector")
        .select(
            *df.columns,
            ((F.col("first") + n_preceding) % len(node_hashes)).alias("arc"),
        )
    )


def _with_rank(df: DataFrame, tie: str) -> DataFrame:
    """Add each row's ``rank`` in its arc by id hash (``turn``), splitting large arcs into range buckets (``lane``)."""
    df = df.withColumn(
        "lane", F.floor((F.col("turn") / 2.0**64 + 0.5) * F.col("n_lanes"))
    )
    sort_keys = ["turn", "document.doc_id", F.xxhash64(F.col("document")[tie])]
    bucket_sizes = store(df.groupBy("arc", "lane").count())
    if not bucket_sizes.where(F.col("count") > 4 * LANE_ROWS).isEmpty():
        # Bucketing cannot split a heavily skewed id. Sampled range partitioning gives the same ranks at a higher cost.
        with_row_ids = store(df.withColumn("row", F.monotonically_increasing_id()))
        ranked = (
            OrderedGroups.of(with_row_ids, ["arc"], [*sort_keys, "row"])
            .add(place=position())
            .rows()
        )
        return ranked.select("document", "arc", (F.col("place") - 1).alias("rank"))
    n_preceding = F.sum("count").over(
        Window.partitionBy("arc").orderBy("lane")
    ) - F.col("count")
    bucket_offsets = bucket_sizes.select(
        "arc", "lane", n_preceding.alias("ahead")
    ).where("ahead > 0")
    return (
        df.withColumn(
            "in_lane",
            F.row_number().over(Window.partitionBy("arc", "lane").orderBy(*sort_keys)),
        )
        .join(broadcast_if_small(bucket_offsets), ["arc", "lane"], "left")
        .select(
            "document",
            "arc",
            (F.coalesce("ahead", F.lit(0)) + F.col("in_lane") - 1).alias("rank"),
        )
    )
