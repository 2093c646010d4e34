"""Tests for embedding near-duplicate detection against a brute-force all-pairs reference."""

from itertools import product

import numpy as np
import pytest

from aidsift.llm import queries
from aidsift.llm.cap_filters import SphericalCapFilters, list_decode
from aidsift.llm.embedding_dedup import cluster_similar_vectors
from tests.llm.support import find_connected_components, read_column, table, sorted_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + (1 - cosine**2) ** 0.5 * orthogonal


def brute_force_dedup(vectors):
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_query_matches_brute_force(spark, small_dir):
    vectors = read_column(small_dir, "embeddings", "vec_id", "embedding")
    expected = brute_force_dedup(
        np.array([vectors[vec_id] for vec_id in range(len(vectors))])
    )
    assert sorted(queries.embedding_dedup(spark, small_dir).collect()) == expected


def test_dense_cluster_edges_are_counted_once_across_filters_and_tiles(spark):
    rng = np.random.default_rng(1)
    centres = l2_normalize(rng.normal(size=(60, 48)))
    near_duplicates = make_vectors_at_cosine(
        centres[[0] * 70 + [1] * 9 + list(range(2, 40))], 0.995, rng
    )
    below_threshold = make_vectors_at_cosine(centres[40:], 0.9499, rng)
    vectors = rng.permutation(
        np.vstack(
            [
                centres,
                near_duplicates,
                near_duplicates[:5],
                3 * near_duplicates[:2],
                below_threshold,
            ]
        )
    )
    actual = cluster_similar_vectors(
        table(spark, enumerate(vectors.tolist()), SCHEMA), tile_rows=25
    )
    assert sorted(actual.collect()) == brute_force_dedup(vectors)


def test_handles_invalid_vectors_and_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (22, [1e-300, 2e-300]),
    ]
    rows += [
        (23, [1.0, 2.0, 0.0]),
        (24, [-1.0, -2.0]),
        (None, [1.0, 2.0]),
        *enumerate(invalid_vectors),
    ]
    expected = [(20, 3, 20, True)] * 2 + [(21, 3, 20, False), (22, 3, 20, False)]
    expected += [(vec_id, 0, vec_id, True) for vec_id in (23, 24, None, *range(12))]
    assert sorted_rows(
        cluster_similar_vectors(table(spark, rows, SCHEMA)).collect()
    ) == sorted_rows(expected)
    assert cluster_similar_vectors(table(spark, [], SCHEMA)).collect() == []


@pytest.mark.parametrize(
    ("dimension", "count"), [(64, 1000), (64, 10**8), (5, 1000), (384, 10**5)]
)
def test_filters_have_high_recall_at_threshold_and_few_false_positives(
    dimension, count
):
    rng = np.random.default_rng(2)
    filters = SphericalCapFilters(dimension, count, 0.95, 0.995, seed=0)
    anchors = l2_normalize(rng.normal(size=(400, dimension)) ** 5)
    anchor_hits, similar_hits, orthogonal_hits = (
        set(zip(*filters.passed_by(vectors)))
        for vectors in (
            anchors,
            make_vectors_at_cosine(anchors, 0.95, rng),
            make_vectors_at_cosine(anchors, 0.0, rng),
        )
    )
    assert len(dict(anchor_hits & similar_hits)) >= 0.96 * len(anchors)
    assert len(dict(anchor_hits & orthogonal_hits)) <= 2


def test_list_decoding_finds_all_filters_above_threshold():
    scores = np.random.default_rng(3).normal(size=(3, 50, 6))
    row_indices, filter_ids = list_decode(scores, 3.0)
    match_counts = [
        sum(sum(choice) >= 3.0 for choice in product(*scores[:, row]))
        for row in range(50)
    ]
    assert np.bincount(row_indices).tolist() == [
        max(count, 1) for count in match_counts
    ]
    assert len(set(zip(row_indices, filter_ids))) == len(row_indices)
