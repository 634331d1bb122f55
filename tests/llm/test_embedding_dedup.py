"""Tests for embedding near-duplicate detection against a brute-force all-pairs reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tests.support import assert_same_rows, rows
from wardlens.llm import embedding_dedup, tiles, vector_links
from wardlens.llm.centred_search import CentredSearch
from wardlens.llm.embedding_dedup import (
    find_near_duplicate_vectors,
    estimate_required_passes,
)

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_dedup(vectors: np.ndarray, threshold: float = 0.95) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    groups = plain.connected_components(
        len(unit_vectors), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(adjacency[i].sum()), group, i == group)
        for i, group in enumerate(groups)
    ]


def rotate_vectors(rng, vectors: np.ndarray, cosine: float) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= unit_vectors * (unit_vectors * orthogonal).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def test_matches_pairs_just_above_threshold_but_not_below(table):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(1500, 32))
    vectors = np.vstack(
        [
            base,
            rotate_vectors(rng, base[:500], 0.950001),
            rotate_vectors(rng, base[500:1000], 0.949999),
        ]
    )
    actual = rows(
        find_near_duplicate_vectors(
            table(enumerate(vectors.tolist()), SCHEMA), window=32
        )
    )
    expected = brute_force_dedup(vectors)
    assert all(
        row[1] <= expected_row[1]
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert (
        sum(row[1] for row in actual)
        >= 0.99 * sum(expected_row[1] for expected_row in expected)
        == 990
    )


@pytest.mark.parametrize("tile_values", [embedding_dedup.TILE_VALUES, 3000])
def test_finds_duplicates_in_cluster_with_below_threshold_similarity(
    table, monkeypatch, tile_values
):
    monkeypatch.setattr(tiles, "TILE_MEMBERS", 100)
    monkeypatch.setattr(embedding_dedup, "TILE_VALUES", tile_values)
    rng = np.random.default_rng(3)
    cluster = rotate_vectors(rng, np.tile(rng.normal(size=64), (700, 1)), 0.94)
    vectors = np.vstack(
        [
            cluster,
            rotate_vectors(rng, cluster[:200], 0.950001),
            rng.normal(size=(1200, 64)),
        ]
    )
    actual = rows(
        find_near_duplicate_vectors(
            table(enumerate(vectors.tolist()), SCHEMA), window=4
        )
    )
    expected = brute_force_dedup(vectors)
    assert all(
        row[1] <= expected_row[1]
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert (
        sum(row[1] for row in actual)
        >= 0.99 * sum(expected_row[1] for expected_row in expected)
        >= 396
    )


def test_centred_search_prunes_comparisons_for_anisotropic_vectors():
    rng = np.random.default_rng(4)
    n_vectors = 30_000
    n_duplicates = 1000
    residuals = rng.normal(size=(n_vectors - n_duplicates, 63))
    residuals = np.vstack(
        [residuals, rotate_vectors(rng, residuals[:n_duplicates], 0.7501)]
    )
    # Cosine similarity is about 0.8 for arbitrary pairs and just above 0.95 for the injected near-duplicates.
    unit_vectors = np.insert(
        math.sqrt(0.2) * residuals / np.linalg.norm(residuals, axis=1, keepdims=True),
        0,
        math.sqrt(0.8),
        axis=1,
    )
    search = CentredSearch(unit_vectors, np.arange(n_vectors), 0.95, seed=0)
    left, right = (column.to_numpy() for column in search.edges().columns)
    assert (
        right - left == n_vectors - n_duplicates
    ).sum() >= 0.99 * n_duplicates and len(left) <= n_duplicates + 2
    assert search.n_compared < 0.3 * math.comb(n_vectors, 2)


def test_centred_search_finds_edges_in_nested_clusters_and_near_centroid():
    rng = np.random.default_rng(5)
    axes = rotate_vectors(rng, np.tile(rng.normal(size=32), (3, 1)), 0.5)
    clusters = np.vstack(
        [
            rotate_vectors(rng, np.tile(axis, (1500, 1)), cosine)
            for axis, cosine in zip(axes, (0.6, 0.85, 0.93))
        ]
    )
    near_centroid = rotate_vectors(rng, np.tile(clusters.mean(axis=0), (20, 1)), 0.975)
    unit_vectors = np.vstack(
        [clusters, near_centroid, rotate_vectors(rng, clusters[::9], 0.950001)]
    )
    edges = CentredSearch(
        unit_vectors, np.arange(len(unit_vectors)), 0.95, seed=0
    ).edges()
    assert plain.connected_components(
        len(unit_vectors), zip(*edges.to_pydict().values())
    ) == [row[2] for row in brute_force_dedup(unit_vectors)]


def test_counts_are_exact_for_clusters_larger_than_window_and_tile(table, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_MEMBERS", 40)
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 50)
    monkeypatch.setattr(embedding_dedup, "TILE_VALUES", 1000)
    rng = np.random.default_rng(1)
    centre = np.tile(rng.normal(size=16), (150, 1))
    cluster = np.vstack(
        [rotate_vectors(rng, centre, 0.995), rotate_vectors(rng, centre, 0.97)]
    )
    vectors = np.vstack([cluster, cluster[::7], centre, rng.normal(size=(200, 16))])
    actual = find_near_duplicate_vectors(
        table(enumerate(vectors.tolist()), SCHEMA), window=8
    )
    assert_same_rows(actual, brute_force_dedup(vectors))


def test_dense_cluster_with_chain_and_large_norm_outlier_needs_few_comparisons(
    table, monkeypatch
):
    comparisons = []

    def spy_tile_pairs(*args):
        pairs = tiles.tile_pairs(*args)
        comparisons.append(
            pairs.agg(
                F.sum(F.size("members") * F.size(F.coalesce("others", "members")))
            ).first()[0]
        )
        return pairs

    monkeypatch.setattr(vector_links, "tile_pairs", spy_tile_pairs)
    rng = np.random.default_rng(2)
    axes = np.eye(16)
    angles = np.linspace(0.01, math.pi, 300)[:, None]
    cluster = rotate_vectors(rng, np.tile(axes[0], (1000, 1)), 0.999)
    chain = np.cos(angles) * axes[0] + np.sin(angles) * axes[1]
    vectors = np.vstack(
        [
            cluster,
            chain,
            chain * [1, *[-1] * 15],
            1e9 * rotate_vectors(rng, axes[:1], 0.96),
        ]
    )
    assert_same_rows(
        find_near_duplicate_vectors(table(enumerate(vectors.tolist()), SCHEMA)),
        brute_force_dedup(vectors),
    )
    assert sum(comparisons) < len(vectors) ** 2 / 20


def test_handles_ring_of_vectors_with_zero_mean(table):
    side = np.stack([np.full(32, 16.0), np.arange(-16.0, 16.0)], axis=1)
    vectors = np.vstack([side, -side, side[:, ::-1] * [-1, 1], side[:, ::-1] * [1, -1]])
    assert_same_rows(
        find_near_duplicate_vectors(table(enumerate(vectors.tolist()), SCHEMA)),
        brute_force_dedup(vectors),
    )


def test_handles_edge_case_vectors_and_ids(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    input_rows = [
        *enumerate(invalid_vectors),
        (10, [1.0, 1.0]),
        (10, [1.0, 1.0]),
        (11, [1e300, 1e300]),
        (None, [1e-300, 1e-300]),
        (12, [-1.0, -1.0]),
        (12, [1.0, 1.0, 1.0]),
        (13, [2.0, 2.0, 2.1]),
        (None, [1.0, -1.0]),
        (14, [1.0] * 5000),
    ]
    assert_same_rows(
        find_near_duplicate_vectors(table(input_rows, SCHEMA)),
        [
            *((i, 0, i, True) for i in range(len(invalid_vectors))),
            (10, 3, 10, True),
            (10, 3, 10, True),
            (11, 3, 10, False),
            (None, 3, 10, False),
            (12, 0, 12, True),
            (12, 1, 12, True),
            (13, 1, 12, False),
            (None, 0, None, True),
            (14, 0, 14, True),
        ],
    )


def test_required_passes_increase_with_vector_count():
    assert (
        estimate_required_passes(100, 0.95, 128)
        == 1
        < estimate_required_passes(10**5, 0.95, 128)
        < estimate_required_passes(10**9, 0.95, 128)
        < 100
    )


def test_handles_empty_input_and_rejects_invalid_threshold(table):
    assert find_near_duplicate_vectors(table([], SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicate_vectors(table([], SCHEMA), threshold=0)
