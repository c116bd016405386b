"""Test k-means, mini-batch k-means, k selection and Ward clustering against reference implementations."""

import numpy as np
import pandas as pd
import pytest

from cohortwise.columns import MONETARY_FEATURES
from cohortwise.operators import kmeans
from cohortwise.operators.kmeans import Trial
from cohortwise.operators.points import (
    deduplicate_points,
    checkpoint_unit_weight_points,
)
from cohortwise.operators.quality import select_best_candidate, search_k
from cohortwise.settings import Settings
from tests import brute_force
from tests.tables import (
    DIMS,
    make_blobs,
    build_robust_scaled_vectors,
    make_vector_table,
)


@pytest.fixture(scope="module")
def vectors(sql) -> np.ndarray:
    return build_robust_scaled_vectors(sql("FROM customer_export"), MONETARY_FEATURES)


def test_recovers_true_clusters_and_selects_k_with_best_exact_silhouette(spark):
    blobs, true_labels = make_blobs([3000, 800, 500, 40])
    points = checkpoint_unit_weight_points(make_vector_table(spark, blobs), DIMS)
    candidates = search_k(points, DIMS, [Trial(k) for k in range(2, 7)])
    labels = {
        candidate.trial.k: brute_force.nearest_centre(blobs, candidate.fit.centres)
        for candidate in candidates
    }
    minibatch = kmeans.fit_minibatch(points, DIMS, Trial(4), batch_size=100)
    assert (
        labels[4].tolist()
        == brute_force.nearest_centre(blobs, minibatch.centres).tolist()
        == true_labels.tolist()
    )
    best_k = max(
        labels, key=lambda k: brute_force.silhouettes(blobs, labels[k])[:, 2].mean()
    )
    assert select_best_candidate(candidates, "silhouette").trial.k == best_k


def test_empty_clusters_sort_last_when_k_exceeds_distinct_points(spark):
    points = deduplicate_points(
        make_vector_table(spark, np.repeat([[0.1] * 6, [0.7] * 6], [30, 3], axis=0)),
        DIMS,
    )
    k1, k4 = search_k(points, DIMS, [Trial(1), Trial(4)])
    assert k4.fit.sizes.tolist() == [30, 3, 0, 0]
    assert (
        k4.quality.silhouette,
        k4.quality.calinski_harabasz,
        k4.quality.davies_bouldin,
    ) == (1, 1, 0)
    assert (
        k1.quality.composite is None
        and select_best_candidate([k1, k4], "composite") is k4
    )


def test_empty_cluster_is_reseeded_at_farthest_point(spark, monkeypatch):
    blobs, _ = make_blobs([50, 30])
    monkeypatch.setattr(
        kmeans,
        "_settled_starts",
        lambda *_: (np.array([0]), [np.array([blobs[0], [1e6] * 6])]),
    )
    [fit] = kmeans.fit_kmeans(
        checkpoint_unit_weight_points(make_vector_table(spark, blobs), DIMS),
        DIMS,
        [Trial(2)],
    )
    assert fit.sizes.tolist() == [50, 30]


def test_centres_converge_to_means_of_high_variance_clusters(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(40_000, 6))
    data[::5, 5] = rng.uniform(1, 5000, 8000)
    [fit] = kmeans.fit_kmeans(
        checkpoint_unit_weight_points(make_vector_table(spark, data), DIMS),
        DIMS,
        [Trial(9)],
    )
    means = brute_force.cluster_means(
        data, brute_force.nearest_centre(data, fit.centres)
    )
    assert np.linalg.norm(fit.centres - means, axis=1).max() <= 0.02


def test_zero_tolerance_iterates_until_assignments_are_stable(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "SUMMARY_CELLS", 64)
    data = np.random.default_rng(3).uniform(size=(10_000, 6)) * [3, 1, 1, 1, 1, 1]
    trials = [Trial(3), Trial(3, tolerance=0)]
    reassignment_rates = []
    for fit in kmeans.fit_kmeans(
        checkpoint_unit_weight_points(make_vector_table(spark, data), DIMS),
        DIMS,
        trials,
        starts=1,
    ):
        labels = brute_force.nearest_centre(data, fit.centres)
        reassignment_rates.append(
            np.mean(
                brute_force.nearest_centre(
                    data, brute_force.cluster_means(data, labels)
                )
                != labels
            )
        )
    assert (
        0 == reassignment_rates[1] < reassignment_rates[0] <= Settings.kmeans_tolerance
    )
