"""Test fixed-point k-means against a pure-Python integer reference, and Ptolemaic bounds against exact distances."""

import hashlib
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from cohortwise.llm.centroids import cluster_embeddings
from cohortwise.llm.pivots import Pivots
from tests.llm.corpus import sort_rows, table

SCHEMA = "vec_id bigint, embedding array<double>"


def reference_kmeans(
    rows: list[tuple], n_clusters: int, n_rounds: int, dimensions: int
) -> tuple[list, list]:
    valid_rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if vector
        and len(vector) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    shuffled = sorted(
        valid_rows,
        key=lambda row: (
            row[0] is None,
            hashlib.sha256(f"3:{row[0]}".encode()).hexdigest(),
            row[1],
        ),
    )
    centroids = [vector for _, vector in shuffled[:n_clusters]]

    def find_nearest(vector: list[int]) -> tuple[int, int]:
        return min(
            (sum((a - b) ** 2 for a, b in zip(vector, centroid)), i)
            for i, centroid in enumerate(centroids)
        )

    for _ in range(n_rounds):
        labels = [find_nearest(vector)[1] for _, vector in valid_rows]
        for cluster in set(labels):
            members = [
                vector
                for (_, vector), label in zip(valid_rows, labels)
                if label == cluster
            ]
            centroids[cluster] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return centroids, sort_rows(
        (vec_id, *find_nearest(vector)[::-1]) for vec_id, vector in valid_rows
    )


@given(
    st.integers(0, 10_000),
    st.integers(1, 4),
    st.sampled_from([2, 50, 10**8]),
    st.sampled_from([0, 10**8]),
)
@settings(deadline=None, database=None)
def test_bounds_never_exceed_distances_and_ties_resolve_to_first_centroid(
    seed, dimensions, scale, offset
):
    """Bounds are often tight in low dimensions, and distant pivots risk cancellation between nearly equal products."""
    rng = np.random.default_rng(seed)
    vectors, centroids, points = (
        rng.integers(-scale, scale, (count, dimensions)) for count in (200, 9, 4)
    )
    pivots = Pivots.paired(points + offset)
    squared_distances = np.square(vectors[:, None] - centroids).sum(axis=2)
    pivot_distances = pivots.distances(vectors)
    assert (
        pivots.lower_bounds(pivot_distances, pivots.distances(centroids))
        <= np.sqrt(squared_distances)
    ).all()
    nearest = pivots.nearest(vectors, pivot_distances, centroids)
    assert np.array_equal(
        nearest[:2], [squared_distances.argmin(axis=1), squared_distances.min(axis=1)]
    )


def test_bounds_prune_most_centroids_for_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = (rng.normal(size=(200, 5)) @ rng.normal(0, 100, (5, 64))).astype(int)
    vectors = centroids[rng.integers(200, size=3000)] + rng.integers(
        -20, 20, (3000, 64)
    )
    pivots = Pivots.paired(vectors[:8])
    assert (
        pivots.nearest(vectors, pivots.distances(vectors), centroids).n_measured
        < 0.02 * 3000 * 200
    )


@pytest.mark.parametrize(("n_clusters", "n_rounds"), [(8, 3), (20, 0)])
def test_clusters_match_integer_reference(spark, n_clusters, n_rounds):
    rng = np.random.default_rng(1)
    vectors = np.vstack(
        [rng.normal(size=(400, 5)), np.full((200, 5), -0.3), np.zeros((1, 5))]
    ).tolist()
    invalid = [
        None,
        [],
        [1.0] * 4,
        [1.0] * 6,
        *([1.0] * 4 + [x] for x in (None, math.nan, -math.inf)),
    ]
    rows = [
        *enumerate([*vectors, *invalid]),
        (None, vectors[3]),
        (0, vectors[0]),
        (1, vectors[2]),
        (-4, [1e5] * 5),
    ]
    result = cluster_embeddings(
        table(spark, rows, SCHEMA), n_clusters, n_rounds, dimensions=5
    )
    centroids, assignments = reference_kmeans(rows, n_clusters, n_rounds, 5)
    assert (
        result.centroids.tolist() == centroids
        and sort_rows(result.assignments.collect()) == assignments
    )
    distances = [
        [distance for _, cluster, distance in assignments if cluster == i]
        for i in range(n_clusters)
    ]
    assert sorted(result.summary().collect()) == [
        (i, centroids[i], len(d), sum(d)) for i, d in enumerate(distances)
    ]


def test_centroids_are_capped_at_row_count_and_identical_vectors_use_first(spark):
    result = cluster_embeddings(
        table(spark, [(i, [0.5, -0.0001]) for i in range(3)], SCHEMA), dimensions=2
    )
    assert result.centroids.tolist() == [[512, -1]] * 3
    assert sorted(result.assignments.collect()) == [(i, 0, 0) for i in range(3)]


def test_rejects_components_that_would_overflow(spark):
    with pytest.raises(SparkRuntimeException, match="smaller scale"):
        cluster_embeddings(table(spark, [(0, [1e30, 0.0])], SCHEMA), dimensions=2)
