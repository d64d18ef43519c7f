"""Tests for near-duplicate embedding detection against a brute-force reference."""

import numpy as np
import pytest

from emberlake.llm import embeddings as operator
from emberlake.llm.embeddings import group_near_duplicate_vectors
from emberlake.llm.multi_index import MultiIndex, tune_index, l2_normalize
from tests.llm.support import reference_components, with_clashing_columns
from tests.support import rows, table


def embeddings(spark, vectors: list[tuple]):
    return with_clashing_columns(
        table(spark, vectors, "vec_id long, embedding array<double>")
    )


def similarity_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = l2_normalize(vectors)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


def test_traversal_visits_every_cell_in_order_of_distance():
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.normal(size=(200, 7)))
    index = MultiIndex.fit(vectors, 36, rng)
    centroids = np.array(
        [[*row, *column] for row in index.codebooks[0] for column in index.codebooks[1]]
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (index.nearest_cells(vectors, 36) == distances.argsort(axis=1)).all()


def test_meets_recall_target_for_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(2)
    originals = rng.normal(size=(2000, 48))
    vectors = np.vstack(
        [originals, originals + 0.45 * rng.normal(size=originals.shape)]
    )
    embeddings_df = embeddings(spark, list(enumerate(vectors.tolist())))
    groups_df = group_near_duplicate_vectors(
        embeddings_df, cell_rows=32, sample_rows=1500
    )
    counts = np.array(rows(groups_df, "vec_id", "n_links"))[:, 1]
    true_counts = similarity_adjacency_matrix(vectors).sum(axis=1)
    assert true_counts.sum() > 2000
    assert (counts <= true_counts).all()
    assert counts.sum() >= 0.9 * true_counts.sum()


@pytest.mark.parametrize("rows_per_code", [8, 20, 50])
def test_meets_recall_target_for_held_out_vectors_on_fine_grid(rows_per_code):
    rng = np.random.default_rng(5)
    sample, held_out, orthogonal = (
        l2_normalize(rng.normal(size=(6000, 64))) for _ in range(3)
    )
    orthogonal = l2_normalize(
        orthogonal - held_out * (orthogonal * held_out).sum(axis=1, keepdims=True)
    )
    neighbours = 0.9 * held_out + np.sqrt(1 - 0.9**2) * orthogonal
    num_cells = (len(sample) / 2 / rows_per_code) ** 2
    index = tune_index(sample, num_cells, threshold=0.9, recall=0.95, seed=0)
    hits = index.grid.nearest_cells(held_out, index.probes) == index.grid.nearest_cells(
        neighbours, 1
    )
    assert hits.any(axis=1).mean() == pytest.approx(0.95, abs=0.015)


def test_tiling_oversized_cell_counts_each_edge_once(spark):
    rng = np.random.default_rng(3)
    centroid = rng.normal(size=16)
    loose_cluster, tight_cluster = (
        centroid + noise * rng.normal(size=(150, 16)) for noise in (0.3, 0.02)
    )
    parts = [
        loose_cluster,
        tight_cluster,
        loose_cluster[:1].repeat(40, axis=0),
        rng.normal(size=(99, 16)),
    ]
    vectors = rng.permutation(np.vstack(parts))
    embeddings_df = embeddings(spark, list(enumerate(vectors.tolist())))
    adjacency = similarity_adjacency_matrix(vectors)
    component_ids = reference_components(np.argwhere(adjacency).tolist())
    assert rows(
        group_near_duplicate_vectors(embeddings_df, cell_rows=1000, tile_rows=12)
    ) == [
        (n, degree, component_ids.get(n, n), component_ids.get(n, n) == n)
        for n, degree in enumerate(adjacency.sum(axis=1))
    ]


def test_counts_tight_cluster_edges_without_pairwise_comparison(spark, monkeypatch):
    tiled_dfs = []
    original_in_tiles = operator._in_tiles

    def spy_in_tiles(*args):
        tiled_dfs.append(original_in_tiles(*args))
        return tiled_dfs[-1]

    monkeypatch.setattr(operator, "_in_tiles", spy_in_tiles)
    cluster = 1 + 0.02 * np.random.default_rng(4).normal(size=(2000, 16))
    groups_df = group_near_duplicate_vectors(
        embeddings(spark, list(enumerate(cluster.tolist()))), tile_rows=8
    )
    assert set(rows(groups_df, "n_links", "component_id")) == {(1999, 0)}
    assert tiled_dfs[0].isEmpty()


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
    ]
    groups_df = group_near_duplicate_vectors(
        embeddings(
            spark, [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 1.0])]
        )
    )
    assert rows(groups_df) == [
        *[(n, 0, n, True) for n in range(12)],
        *[(20, 1, 20, True), (21, 1, 20, False), (21, 1, 20, False), (22, 0, 22, True)],
    ]
