"""Tests for nearest-neighbour search, voting and oversampling against brute-force distances."""

from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from aidsift.cluster import get_shared_dir
from aidsift.models.features import VECTOR_TYPE
from aidsift.queries import features_sql, scoring
from tests.support import labelled_rows, run_sql


def load_dense_vectors(sql: str, input_dir: str) -> dict[int, np.ndarray]:
    vectors = defaultdict(lambda: np.zeros(5001))
    for key, index, value in zip(*run_sql(sql, input_dir).to_pydict().values()):
        vectors[key][index] = value
    return dict(vectors)


def pairwise_distances(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    a, b = np.array(left), np.array(right)
    return np.sqrt(
        np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)
    )


def precision_at_5(rows, query_vectors: dict, candidate_vectors: dict) -> float:
    index_by_key = {key: i for i, key in enumerate(candidate_vectors)}
    distances = pairwise_distances(
        [query_vectors[row[0]] for row in rows], list(candidate_vectors.values())
    )
    kth_distance = np.sort(distances, axis=1)[:, :5].max(axis=1)
    neighbor_distances = np.take_along_axis(
        distances, np.array([[index_by_key[n] for n in r[1]] for r in rows]), axis=1
    )
    return np.mean(neighbor_distances <= kth_distance[:, None] + 1e-6)


def make_random_vectors(count: int, seed: int) -> dict[int, np.ndarray]:
    """Generate random term vectors with a binary flag as the last feature.

    A third of the vectors have identical terms, and a few have no terms.
    """
    rng = np.random.default_rng(seed)
    terms = (rng.random((count, 60)) < 0.06).astype(float)
    terms[::3] = np.arange(60) < 4
    terms *= 0.5 / np.maximum(np.linalg.norm(terms, axis=1, keepdims=True), 1)
    return dict(enumerate(np.column_stack([terms, rng.random(count) < 0.1])))


def create_vectors_df(spark, vectors: dict[int, np.ndarray]):
    def to_sparse(vector):
        return [
            (i, float(v)) for i, v in enumerate(vector) if v or i == len(vector) - 1
        ]

    rows = [(key, to_sparse(vector)) for key, vector in vectors.items()]
    return spark.createDataFrame(rows, f"msg_seq bigint, features {VECTOR_TYPE}")


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_messages_are_labelled_by_their_nearest_neighbors(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    labels = labelled_rows(input_dir)
    store_vectors = load_dense_vectors(features_sql.FEATURE_MATRIX, input_dir)
    query_vectors = load_dense_vectors(features_sql.INBOX_FEATURES, input_dir)
    rows = scoring.nearest_neighbor_labels(spark, input_dir).collect()
    assert sorted(row.inbox_id for row in rows) == sorted(query_vectors)
    assert (
        precision_at_5(rows, query_vectors, {key: store_vectors[key] for key in labels})
        >= 0.93
    )
    for row in rows:
        assert row.neighbors == sorted(set(row.neighbors)) and len(row.neighbors) == 5
        votes = Counter(
            label for neighbor in row.neighbors for label in labels[neighbor]
        )
        assert row.predicted == sorted(
            label for label, count in votes.items() if count >= 3
        )
