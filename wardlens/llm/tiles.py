"""Pairwise comparison for groups of any size. Each group is packed into *tiles*: rows with a bounded array of members.

Tasks receive pairs of tiles and return only their results, so member pairs are never materialized as rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.storage import (
    LARGE_ROW_WRITE_OPTIONS,
    Store,
    broadcast_if_small,
    hint_shuffle_join,
)
from wardlens.operators.partitioning import get_shuffle_partitions

TILE_MEMBERS = 512


def pack_tiles(
    df: DataFrame, materialize: Store, size: Column | None = None
) -> DataFrame:
    """Aggregate distinct (``group``, ``member``) rows into (``group``, ``tile``, ``members``) rows.

    The target number of members per tile is ``size``, which may vary by group and defaults to ``TILE_MEMBERS``.
    """
    tile_counts = df.groupBy("group").agg(
        F.ceil(F.count("*") / (TILE_MEMBERS if size is None else size)).alias("n_tiles")
    )
    tile = F.pmod(F.xxhash64("member"), F.coalesce("n_tiles", F.lit(1))).alias("tile")
    with_tile_counts = df.join(
        broadcast_if_small(materialize(tile_counts.where("n_tiles > 1"))),
        "group",
        "left",
    )
    tiles = with_tile_counts.groupBy("group", tile).agg(
        F.collect_list("member").alias("members")
    )
    return (
        materialize(tiles)
        if size is None
        else materialize(tiles, LARGE_ROW_WRITE_OPTIONS)
    )


def tile_pairs(
    tiles: DataFrame,
    neighbours: DataFrame,
    materialize: Store,
    within: DataFrame | None = None,
) -> DataFrame:
    """Return ``members`` and ``others`` for each tile pair to compare; ``others`` is null for a self-comparison.

    Tiles are paired across groups for each (``group``, ``other_group``) row in ``neighbours``. Tiles in ``within``
    (all tiles by default) are also paired within their own group.
    """
    within = tiles if within is None else within
    tile_keys = hint_shuffle_join(tiles.select("group", "tile"))
    other_tile_keys = tile_keys.toDF("other_group", "other_tile")
    later_tile_keys = (
        within.where("tile > 0")
        .select("group", "group", "tile")
        .toDF("group", "other_group", "other_tile")
    )
    intra_group_pairs = later_tile_keys.join(tile_keys, "group").where(
        "tile < other_tile"
    )
    pairs = materialize(
        neighbours.join(tile_keys, "group")
        .join(other_tile_keys, "other_group")
        .unionByName(intra_group_pairs)
    )

    other_tiles = hint_shuffle_join(
        tiles.select("group", "tile", "members").toDF(
            "other_group", "other_tile", "others"
        )
    )
    pairs_with_members = tiles.join(broadcast_if_small(pairs), ["group", "tile"]).join(
        other_tiles, ["other_group", "other_tile"]
    )
    self_pairs = within.where(F.size("members") > 1)
    # Repartition explicitly: a pair's cost is the product of its tile sizes, which Spark cannot infer from byte size.
    repartitioned = pairs_with_members.unionByName(
        self_pairs, allowMissingColumns=True
    ).repartition(get_shuffle_partitions(tiles), *pairs.columns)
    return repartitioned.select("members", "others")
