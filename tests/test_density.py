"""Tests for neighbour search, density clustering and t-SNE, using small blocks so most edges cross block boundaries."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortwise.columns import MONETARY_FEATURES, get_dimension_columns
from cohortwise.functions.spatial import find_nearest_neighbours
from cohortwise.operators import directory, neighbours, tsne
from cohortwise.operators.points import deduplicate_points
from cohortwise.queries import diagnostics
from tests import brute_force
from tests.tables import (
    DIMS,
    make_blobs,
    load_member_vectors,
    build_robust_scaled_vectors,
    to_pandas,
    make_vector_table,
)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(neighbours, "MIN_BLOCK_POINTS", 1)
    monkeypatch.setattr(neighbours, "BLOCK_POINTS", 300)


def _make_rings_with_noise() -> np.ndarray:
    rng = np.random.default_rng(0)
    angle = rng.uniform(0, 2 * np.pi, 900)
    radius = np.repeat([1, 3], [300, 600]) + rng.normal(0, 0.08, 900)
    rings = radius[:, None] * np.column_stack([np.cos(angle), np.sin(angle)])
    return np.vstack([rings, rng.uniform(-4, 4, (50, 2))])


def _make_lattice_with_duplicates() -> np.ndarray:
    """Generate integer points so that most distances tie. One point accounts for a third of the rows."""
    return np.vstack(
        [
            np.random.default_rng(1).geometric(0.25, (1000, 3)),
            np.ones((500, 3)),
            [[1e9, 0, 0]],
        ]
    )


def _make_sentinel_clusters() -> np.ndarray:
    """Generate small clusters sharing a huge sentinel value, so their internal distances are tiny relative to it."""
    points = make_blobs([300, 200], width=3)[0]
    points[::25, 0], points[1::25, 1] = 999_999_999_999, -1e15
    return points


def _make_isolated_clusters() -> np.ndarray:
    """Generate clusters far enough apart that some blocks have no cross-block neighbours."""
    return (
        make_blobs([256] * 4, width=4)[0] + np.repeat(np.arange(4), 256)[:, None] * 1e4
    )


@settings(deadline=None, max_examples=40, database=None, derandomize=True)
@given(
    size=st.integers(1, 600),
    width=st.integers(1, 5),
    count=st.integers(1, 40),
    seed=st.integers(0, 99),
)
def test_neighbour_search_within_block_is_exact(size, width, count, seed):
    points = np.unique(
        np.random.default_rng(seed).standard_cauchy((size, width)).round(seed % 3),
        axis=0,
    )
    seen_indices = []
    for indices, _, distances in find_nearest_neighbours(points, points, count):
        seen_indices.extend(indices)
        expected = [
            np.sort(brute_force.distances_from(points[i], points))[:count]
            for i in indices
        ]
        np.testing.assert_allclose(distances, expected, atol=1e-9)
    assert sorted(seen_indices) == list(range(len(points)))


def test_core_distances_are_exact_across_blocks(spark, small_blocks):
    vectors = np.vstack([_make_lattice_with_duplicates(), _make_sentinel_clusters()])
    dims = list(get_dimension_columns(3))
    df = make_vector_table(spark, vectors)
    core_distances_df = neighbours.core_distances(
        deduplicate_points(df, dims), dims, [1, 9]
    )
    actual = to_pandas(df.join(core_distances_df, dims), "customer_id")
    for rank in (1, 9):
        np.testing.assert_allclose(
            actual[f"core_{rank}"], brute_force.core_distances(vectors, rank)
        )


def test_pivots_prune_blocks_in_high_dimensions_without_missing_neighbours(
    spark, small_blocks, monkeypatch
):
    monkeypatch.setattr(directory, "MAX_BLOCKS", 32)
    monkeypatch.setattr(neighbours, "BLOCK_POINTS", 90)
    rng = np.random.default_rng(0)
    dims = list(get_dimension_columns(18))
    vectors = rng.normal(size=(4000, 4)) @ rng.normal(size=(4, 18)) + rng.normal(
        0, 0.1, (4000, 18)
    )
    points_df = deduplicate_points(df := make_vector_table(spark, vectors), dims)
    actual = to_pandas(
        df.join(neighbours.core_distances(points_df, dims, [10]), dims), "customer_id"
    )
    np.testing.assert_allclose(
        actual["core_10"], brute_force.core_distances(np.asfortranarray(vectors), 10)
    )

    blocks = neighbours.partition_into_blocks(points_df, dims, 10)
    count_with_pivots = neighbours.route_to_nearby_blocks(blocks, 10).count()
    monkeypatch.setattr(neighbours, "BOXED_DIMENSIONS", 18)
    assert (
        count_with_pivots < 0.95 * neighbours.route_to_nearby_blocks(blocks, 10).count()
    )


def test_tsne_preserves_neighbours_better_than_pca(spark, small_blocks):
    vectors, labels = make_blobs([600, 500, 400], width=4)
    df = make_vector_table(spark, vectors)
    dims = list(get_dimension_columns(4))
    embedded_df = df.join(tsne.embed(deduplicate_points(df, dims), dims), dims)
    embedding = to_pandas(embedded_df, "customer_id")[list(tsne.AXES)].to_numpy()
    left_vectors, singular_values, _ = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    pca_recall = brute_force.neighbour_recall(
        vectors, (left_vectors * singular_values)[:, :2], 15
    )
    assert brute_force.neighbour_recall(vectors, embedding, 15) > max(
        0.5, 2 * pca_recall
    )
    assert (
        np.mean(
            brute_force.nearest_centre(
                embedding, brute_force.cluster_means(embedding, labels)
            )
            == labels
        )
        > 0.95
    )


def test_tsne_neighbour_recall_is_stable_when_input_grows_sixfold(spark, data_dir):
    vectors = build_robust_scaled_vectors(
        pd.read_parquet(data_dir / "sf0.1/customer_export.parquet"), MONETARY_FEATURES
    )
    recalls = []
    for size in (2000, 12_000):
        df = make_vector_table(
            spark, np.random.default_rng(0).permutation(vectors)[:size]
        )
        embedded = to_pandas(tsne.embed(deduplicate_points(df, DIMS), DIMS))
        spaces = (
            np.asfortranarray(embedded[list(columns)]) for columns in (DIMS, tsne.AXES)
        )
        recalls.append(brute_force.neighbour_recall(*spaces, 10, every=size // 2000))
    assert recalls[1] > recalls[0] - 0.04 > 0.65


def test_tsne_map_includes_every_member_with_its_cluster_mean(spark, book_dir, sql):
    vectors, clusters = load_member_vectors(sql)
    result = to_pandas(diagnostics.tsne_map(spark, book_dir))
    embedding = result[list(tsne.AXES)]
    assert result["cluster"].tolist() == clusters.tolist()
    np.testing.assert_allclose(
        result[["center_tsne_x", "center_tsne_y"]],
        embedding.groupby(clusters).transform("mean"),
    )
    unique_vectors, first_indices, inverse = np.unique(
        vectors, axis=0, return_index=True, return_inverse=True
    )
    assert np.array_equal(embedding, embedding.to_numpy()[first_indices][inverse])
    assert (
        brute_force.neighbour_recall(
            unique_vectors, embedding.to_numpy()[first_indices], 10
        )
        > 0.7
    )
