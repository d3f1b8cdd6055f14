import math

import numpy as np
import pytest

from linkloom.llm.collisions import CollisionScheme, find_candidate_pairs
from linkloom.llm.queries import near_duplicate_vectors
from linkloom.llm.similar_vectors import find_similar_vector_groups
from linkloom.llm.tables import load_table
from linkloom.llm.tasks import map_groups
from tests.compare import assert_same_rows, to_tuples
from tests.llm.brute_force import find_connected_components
from tests.llm.samples import table

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def expected_groups(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    component_ids = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (n, degree, component_ids[n], component_ids[n] == n)
        for n, degree in zip(component_ids, adjacency.sum(1).tolist())
    ]


def test_embeddings_table_groups_match_brute_force(spark, corpus):
    rows = to_tuples(load_table(spark, corpus, "embeddings"))
    assert_same_rows(near_duplicate_vectors(spark, corpus), expected_groups(rows))


@pytest.mark.parametrize("block_size", [4096, 150, 12], ids=["whole", "tiles", "cells"])
def test_groups_match_brute_force(spark, hot_keys, block_size):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(80, 32))[np.maximum(rng.integers(-40, 80, 400), 0)]
    vectors = (centroids + 0.27 * rng.normal(size=centroids.shape)).tolist()
    rows = [
        (n - 9, vector, int(n % 7 == 0))
        for n, vector in enumerate(vectors + vectors[:2] * 30)
    ]
    groups_df = find_similar_vector_groups(
        table(spark, VECTOR_SCHEMA, rows), CollisionScheme(recall=1 - 1e-6), block_size
    )
    assert_same_rows(groups_df, expected_groups(rows))


@pytest.mark.parametrize("block_size", [100, 12], ids=["tiles", "cells"])
def test_neighbor_counts_are_exact_for_dense_clusters_with_outliers_and_duplicates(
    spark, block_size
):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(2, 32))[np.arange(450) % 3 // 2]
    noise = rng.choice([0.02, 0.1, 0.2, 0.35], (450, 1), p=[0.5, 0.3, 0.1, 0.1])
    vectors = (centroids + noise * rng.normal(size=centroids.shape)).tolist()
    rows = [
        (n, vector, int(n % 11 == 0)) for n, vector in enumerate(vectors + vectors[:20])
    ]
    scheme = CollisionScheme(recall=1 - 1e-6)
    groups_df = find_similar_vector_groups(
        table(spark, VECTOR_SCHEMA, rows), scheme, block_size, min_crowd=10
    )
    assert_same_rows(groups_df, expected_groups(rows))


def test_large_near_duplicate_cluster_takes_linear_work(spark, monkeypatch):
    rng = np.random.default_rng(3)
    cluster = rng.normal(size=32) + 0.03 * rng.normal(size=(1400, 32))
    vectors = cluster.tolist() + rng.normal(size=(100, 32)).tolist()
    rows = [(n, vector, 0) for n, vector in enumerate(vectors)]
    tile_row_counts = []

    def map_groups_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return map_groups(tiles_df, *args)

    monkeypatch.setattr("linkloom.llm.similar_vectors.map_groups", map_groups_spy)
    groups_df = find_similar_vector_groups(
        table(spark, VECTOR_SCHEMA, rows), block_size=200
    )
    expected = [
        (n, 1399, 0, n == 0) if n < 1400 else (n, 0, n, True) for n in range(1500)
    ]
    assert_same_rows(groups_df, expected)
    assert sum(tile_row_counts) < 2 * len(rows)


def test_collision_threshold_meets_recall_and_rejects_dissimilar_pairs():
    scheme = CollisionScheme(recall=0.95)
    planes = np.linalg.qr(np.random.default_rng(1).normal(size=(1000, 64, 2))).Q
    queries = planes[:, :, 0]
    neighbors = planes @ [0.93, math.sqrt(1 - 0.93**2)]
    left, right = np.divmod(np.arange(1000**2), 1000)
    sketches = scheme.sketches(np.vstack([queries, neighbors]))
    counts = scheme.counts(sketches, left, 1000 + right).reshape(1000, 1000)
    is_candidate = counts >= scheme.min_collisions
    assert 0.95 <= is_candidate.diagonal().mean() < 1
    assert is_candidate.sum() - is_candidate.trace() < 10


def make_pairs_at_threshold(n_pairs: int) -> np.ndarray:
    """Return random unit vectors where rows i and i + n_pairs just exceed the cosine threshold."""
    planes = np.linalg.qr(np.random.default_rng(4).normal(size=(n_pairs, 64, 2))).Q
    return np.vstack([planes[:, :, 0], planes @ [0.9301, math.sqrt(1 - 0.9301**2)]])


def test_candidate_search_meets_recall_with_few_comparisons(monkeypatch):
    scheme = CollisionScheme(recall=0.99)
    original_counts = CollisionScheme.counts
    comparisons = []

    def counts_spy(scheme, sketches, left, right):
        comparisons[-1] += len(left)
        return original_counts(scheme, sketches, left, right)

    monkeypatch.setattr(CollisionScheme, "counts", counts_spy)
    for n in (5000, 10_000):
        comparisons.append(0)
        cluster_ids = np.arange(2 * n)
        left, right = find_candidate_pairs(
            scheme, scheme.sketches(make_pairs_at_threshold(n)), cluster_ids
        )
        assert (right - left == n).sum() + (
            cluster_ids[:n] == cluster_ids[n:]
        ).sum() >= 0.99 * n
    assert comparisons[1] < 2.8 * comparisons[0] and comparisons[1] < 0.02 * math.comb(
        20_000, 2
    )


def test_fetches_embeddings_only_for_candidates_outside_small_dense_clusters(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    clusters = np.repeat(rng.normal(size=(40, 64)), 60, 0) + 0.02 * rng.normal(
        size=(2400, 64)
    )
    vectors = np.vstack(
        [clusters, rng.normal(size=(3000, 64)), make_pairs_at_threshold(50)]
    )
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    tile_row_counts = {}

    def map_groups_spy(tiles_df, *args):
        tile_row_counts["embedding" in tiles_df.columns] = tiles_df.count()
        return map_groups(tiles_df, *args)

    monkeypatch.setattr("linkloom.llm.similar_vectors.map_groups", map_groups_spy)
    monkeypatch.setattr("linkloom.llm.crowds.AREA_ROWS", 100)
    groups_df = find_similar_vector_groups(
        table(spark, VECTOR_SCHEMA, rows), min_crowd=10
    )
    assert_same_rows(groups_df, expected_groups(rows))
    assert tile_row_counts == {False: len(rows), True: 100}


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [1e300, -0.0], 1),
        (3, [1e-300, 0.0], 1),
    ]
    rows += [
        (4, [1.0, 0.0], None),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], 2),
        (7, [1.0], 1),
    ]
    rows += [(3, [5.0, 5.0], 0), (2, [0.0, 1.0], 1), (6, [1.0, 0.0], 1)]
    expected = [(n, 2, 1, n == 1) for n in (1, 2, 3)]
    expected += [(n, 0, n, True) for n in (4, 5, 6, 7, *range(10, 22))]
    assert_same_rows(
        find_similar_vector_groups(
            table(spark, VECTOR_SCHEMA, [*rows, (None, [1.0, 0.0], 1)])
        ),
        expected,
    )


def test_empty_input_returns_no_groups(spark):
    assert to_tuples(find_similar_vector_groups(table(spark, VECTOR_SCHEMA, []))) == []
