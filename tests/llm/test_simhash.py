"""Tests for SimHash grouping and connected components against a brute-force all-pairs reference."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.made_up import generate_text
from tests.support import assert_same_rows, rows
from wardlens.llm import components, simhash, storage, tiles, words
from wardlens.llm.simhash import (
    compute_fingerprints,
    group_fingerprints,
    find_near_duplicate_groups,
)
from wardlens.session import create_local_dataframe


def generate_clustered_fingerprints() -> list[int]:
    """Generate clusters by flipping 1 to 6 bits of earlier fingerprints, plus a hot bucket sharing the low 42 bits."""
    rng = random.Random(1)
    fingerprints = [0, 1 << 63, (1 << 64) - 1]
    for _ in range(400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask
            if rng.random() < 0.9
            else rng.getrandbits(64)
        )
    return list(
        map(
            plain.signed,
            fingerprints + [rng.getrandbits(22) << 42 | 12345 for _ in range(200)],
        )
    )


def assert_groups_match_brute_force(
    spark, fingerprints: list[int], max_distance: int
) -> None:
    input_df = create_local_dataframe(
        spark, enumerate(fingerprints), "doc_id long, fingerprint long"
    ).withColumn("text_hash", F.lit(0))
    expected = plain.connected_components(
        len(fingerprints), plain.find_hamming_pairs(fingerprints, max_distance)
    )
    assert_same_rows(
        group_fingerprints(input_df, max_distance).select("doc_id", "component_id"),
        list(enumerate(expected)),
    )


@pytest.fixture
def comparisons(monkeypatch) -> list[int]:
    """Record the number of fingerprint pairs compared in each bucketing pass."""
    pair_counts = []
    original_verify = simhash._verified

    def spy_verify(pairs, max_distance):
        pair_counts.append(
            pairs.agg(
                F.sum(F.size("members") * F.size(F.coalesce("others", "members")))
            ).first()[0]
            or 0
        )
        return original_verify(pairs, max_distance)

    monkeypatch.setattr(simhash, "_verified", spy_verify)
    return pair_counts


def test_groups_edge_case_rows_and_near_duplicates(table, odd_rows):
    original = generate_text(20, 2400)
    documents = [
        *odd_rows,
        (20, original),
        (21, original + " more"),
        (22, original.replace("\n", "\t ").swapcase()),
    ]
    ids = [doc_id for doc_id, _ in documents]
    fingerprints = [plain.simhash(text) for _, text in documents]
    edges = plain.find_hamming_pairs(fingerprints, 3)
    actual = find_near_duplicate_groups(table(documents)).drop("text_hash").toArrow()
    assert_same_rows(
        actual.drop_columns("kept"),
        list(zip(ids, fingerprints, plain.min_component_ids(ids, edges))),
    )
    representatives = [
        (doc_id, group) for doc_id, _, group, is_kept in rows(actual) if is_kept
    ]
    assert all(doc_id == group for doc_id, group in representatives) and len(
        representatives
    ) == len(set(plain.connected_components(len(ids), edges)))
    assert (21, 21) not in representatives


@pytest.mark.parametrize("length", [1, 4])
def test_chunked_fingerprints_match_reference(table, odd_rows, monkeypatch, length):
    monkeypatch.setattr(words, "CHUNK_BYTES", 7)
    expected = [(doc_id, plain.simhash(text, length)) for doc_id, text in odd_rows]
    assert_same_rows(
        compute_fingerprints(table(odd_rows), length).drop("text_hash"), expected
    )


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_groups_match_brute_force_across_tiles(spark, monkeypatch, distance):
    monkeypatch.setattr(tiles, "TILE_MEMBERS", 16)
    assert_groups_match_brute_force(spark, generate_clustered_fingerprints(), distance)


def test_groups_match_brute_force_within_across_and_outside_hot_buckets(
    spark, monkeypatch, comparisons
):
    monkeypatch.setattr(tiles, "TILE_MEMBERS", 16)
    monkeypatch.setattr(simhash, "SCREENED_PAIRS", 200)
    rng = random.Random(3)
    bucket_sizes = {0b00: 300, 0b01: 300, 0b11: 60}
    fingerprints = [
        plain.signed(rng.getrandbits(20) << 44 | low_bits)
        for low_bits, size in bucket_sizes.items()
        for _ in range(size)
    ]
    assert_groups_match_brute_force(spark, fingerprints, 3)
    assert len(comparisons) > 1


def test_unsplittable_hot_buckets_fall_back_to_all_pairs(
    spark, monkeypatch, comparisons
):
    monkeypatch.setattr(simhash, "CROWD_TILES", 0)
    assert_groups_match_brute_force(spark, generate_clustered_fingerprints(), 3)
    assert len(comparisons) == 2 and comparisons[0] == 0


def test_skewed_segment_needs_few_comparisons(spark, comparisons):
    id_hash = F.xxhash64("id")
    fingerprint = (
        F.when(F.col("id") % 3 == 0, F.shiftleft(id_hash, 32))
        .otherwise(id_hash)
        .alias("fingerprint")
    )
    input_df = spark.range(60_000).select(
        F.col("id").alias("doc_id"), F.lit(0).alias("text_hash"), fingerprint
    )
    assert group_fingerprints(input_df).count() == 60_000
    assert sum(comparisons) < 20_000**2 / 200


def test_tables_that_scale_with_input_are_not_broadcast(spark):
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_execution_ids() -> set[int]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        recent_executions = status_store.executionsList().takeRight(100)
        return {
            recent_executions.apply(i).executionId()
            for i in range(recent_executions.size())
        }

    def get_broadcast_row_counts(execution_id: int) -> list[int]:
        nodes = status_store.planGraph(execution_id).allNodes()
        metric_values = status_store.executionMetrics(execution_id)
        values_by_id = dict(
            entry.split(" -> ", 1)
            for entry in metric_values.mkString("|").split("|")
            if entry
        )
        metric_lists = [
            nodes.apply(i).metrics()
            for i in range(nodes.size())
            if nodes.apply(i).name() == "BroadcastExchange"
        ]
        metrics = [
            node_metrics.apply(i)
            for node_metrics in metric_lists
            for i in range(node_metrics.size())
        ]
        accumulator_ids = [
            str(metric.accumulatorId())
            for metric in metrics
            if metric.name() == "number of output rows"
        ]
        return [
            int(values_by_id.get(accumulator_id, "0").replace(",", ""))
            for accumulator_id in accumulator_ids
        ]

    # Ten fingerprints have a neighbour at Hamming distance 1. All files are small enough for Spark to auto-broadcast.
    fingerprint_expr = "xxhash64(id % 5000) ^ (id DIV 5000) AS fingerprint"
    input_df = spark.range(5010).selectExpr(
        "id AS doc_id", "0 AS text_hash", fingerprint_expr
    )
    previous_ids = get_execution_ids()
    assert group_fingerprints(input_df).where("kept").count() == 5000
    assert (
        0
        < max(
            n
            for execution_id in get_execution_ids() - previous_ids
            for n in get_broadcast_row_counts(execution_id)
        )
        <= 20
    )


def test_connected_components_of_path_and_star_graphs_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(components, "BLOCK_EDGES", 400)
    monkeypatch.setattr(storage, "MAX_BROADCAST_ROWS", 0)
    nodes = random.Random(2).sample(range(1500), 1500)
    edges = [
        *zip(nodes[:599], nodes[1:600]),
        *((nodes[600], leaf) for leaf in nodes[600:1100]),
    ]
    edges += zip(nodes[1100:1300], nodes[1300:])
    nodes_df = spark.range(1500).select(
        F.col("id").alias("node"), F.col("id").alias("first")
    )
    actual = components.connected_components(
        create_local_dataframe(spark, edges * 2, components.EDGE_SCHEMA), nodes_df
    )
    assert_same_rows(
        actual.select("node", "first"),
        list(enumerate(plain.connected_components(1500, edges))),
    )


def test_handles_empty_input(table):
    assert find_near_duplicate_groups(table([])).collect() == []
