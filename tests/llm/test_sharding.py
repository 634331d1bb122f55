"""Tests for sharding with bounded-load consistent hashing."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, rows
from wardlens.llm import sharding
from wardlens.llm.sharding import assign_shards, ring, write_shards


@pytest.fixture(scope="module")
def numbered(spark):
    source = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        (F.col("id") % 500).cast("string")
    )
    return spark.range(6007).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text"), source.alias("source")
    )


def get_shard_sizes(sharded_df) -> list[int]:
    slots_by_shard = defaultdict(list)
    for shard, slot in rows(sharded_df.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    return [len(slots_by_shard[shard]) for shard in sorted(slots_by_shard)]


def get_shard_assignments(sharded_df) -> dict[int, int]:
    return dict(rows(sharded_df.select("document.doc_id", "shard")))


def test_assigns_rows_to_first_clockwise_shard_with_capacity(numbered):
    node_hashes, node_shards = ring(5, 4)
    hashes = rows(
        numbered.select(F.xxhash64("doc_id", F.lit(1)), F.xxhash64("doc_id"), "doc_id")
    )
    unassigned = sorted(
        (sum(node_hash < key_hash for node_hash in node_hashes) % 20, priority, doc_id)
        for priority, key_hash, doc_id in hashes
    )
    capacity = [1202, 1202, 1201, 1201, 1201]
    expected = {}
    step = 0
    while unassigned:
        for node, _, doc_id in unassigned:
            if capacity[shard := node_shards[(node + step) % 20]]:
                capacity[shard], expected[doc_id] = capacity[shard] - 1, shard
        unassigned, step = [
            row for row in unassigned if row[2] not in expected
        ], step + 1
    assert (
        step > 1
        and get_shard_assignments(assign_shards(numbered, 5, virtual_nodes=4))
        == expected
    )


def test_adding_a_shard_reassigns_few_rows(numbered):
    before, after = (
        get_shard_assignments(assign_shards(numbered, n, slack=0.1)) for n in (16, 17)
    )
    assert max(Counter(after.values()).values()) <= 1.1 * 6007 / 17 + 1
    assert sum(before[doc_id] != after[doc_id] for doc_id in before) < 1.5 * 6007 / 17


def test_hot_key_is_balanced_and_partitioned_ranking_preserves_assignments(
    numbered, monkeypatch
):
    baseline_df = assign_shards(numbered, 16, key="source")
    assert Counter(get_shard_sizes(baseline_df)) == {376: 7, 375: 9}
    monkeypatch.setattr(sharding, "LANE_ROWS", 50)
    partitioned_df = assign_shards(numbered.repartition(5), 16, key="source")
    assert_same_rows(
        *(
            df.select("document.doc_id", "shard", "slot")
            for df in (partitioned_df, baseline_df)
        )
    )


def test_skewed_null_ids_are_spread_across_partitions(numbered, monkeypatch):
    skewed_df = numbered.select(
        F.when(F.col("source") != "hot", F.col("doc_id")),
        (F.col("doc_id") % 2).cast("string"),
    )
    baseline_df = assign_shards(skewed_df.toDF("doc_id", "text"), 16).select(
        "document.*", "shard", "slot"
    )
    monkeypatch.setattr(sharding, "LANE_ROWS", 50)
    partitioned_df = assign_shards(skewed_df.toDF("doc_id", "text"), 16).select(
        "document.*", "shard", "slot"
    )
    assert_same_rows(partitioned_df, baseline_df)
    rows_with_partition_id = partitioned_df.withColumn(
        "task", F.spark_partition_id()
    ).collect()
    assert len({row.task for row in rows_with_partition_id if row.doc_id is None}) > 1


def test_edge_case_rows_are_written_unchanged(spark, table, odd_rows, tmp_path):
    write_shards(assign_shards(table(odd_rows), 3), str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert get_shard_sizes(stored_df) == [6, 5, 5]
    assert_same_rows(stored_df.select("document.*"), table(odd_rows))


def test_handles_empty_input_and_rejects_zero_shards(table):
    assert assign_shards(table([]), 4).collect() == []
    with pytest.raises(ValueError, match="ring"):
        assign_shards(table([]), 0)
