"""Test silhouette scores, cluster quality metrics and agreement indices against their definitions."""

import numpy as np
import pytest

from cohortwise.operators import agreement, quality, silhouette
from cohortwise.runtime import create_local_dataframe
from tests import brute_force
from tests.tables import DIMS, to_pandas, make_vector_table


def _estimate_silhouettes(df, dims) -> np.ndarray:
    scored_df = silhouette.with_silhouette(
        df, dims, silhouette.fit_estimators(df, dims)
    )
    return to_pandas(scored_df)["silhouette_score"].to_numpy(float)


def test_quality_scores_match_known_values_and_exclude_noise(spark):
    df = make_vector_table(
        spark, np.array([[1], [2], [3], [10], [99]]), cluster=[0, 0, 1, 1, -1], weight=1
    )
    scores = quality.score_clusters(df, ["x1"], 2)
    assert list(vars(scores).values()) == pytest.approx(
        [4, 2, 0.246679, 2.0, 0.8], abs=1e-6
    )
    sampled_df = quality.sampled_silhouette(df, ["x1"], ["customer_id"], 10, 42)
    assert sampled_df.first() == (4, pytest.approx(scores.silhouette))


def test_silhouette_estimate_handles_overlap_heavy_tails_and_duplicates(spark):
    rng = np.random.default_rng(3)
    vectors = np.vstack(
        [
            rng.normal(size=(3000, 6)),
            rng.standard_t(1.5, (3000, 6)) + 1,
            np.zeros((3000, 6)),
        ]
    )
    clusters = np.where(
        rng.random(9000) < 0.2, rng.integers(0, 3, 9000), np.repeat([0, 1, 2], 3000)
    )
    estimates = _estimate_silhouettes(
        make_vector_table(spark, vectors, cluster=clusters), DIMS
    )
    errors = estimates - brute_force.silhouettes(vectors, clusters)[:, 2]
    assert np.abs(errors).max() < 0.03 and np.abs(errors).mean() < 0.01


def test_agreement_scores_do_not_overflow_on_large_counts(spark):
    cells = [(0, a, b, 10**10 * (3 if a == b else 1)) for a in (0, 1) for b in (0, 1)]
    counts = create_local_dataframe(
        spark,
        [*cells, (1, 0, 5, 10**11), (1, 1, 4, 7)],
        "pair int, a int, b int, n bigint",
    )
    partial_match, relabelled_match = sorted(
        agreement.compute_agreement_scores(counts).collect()
    )
    assert partial_match[2:] == pytest.approx(
        (0.25, 1 + 0.75 * np.log2(0.75) + 0.25 * np.log2(0.25))
    )
    assert relabelled_match[2:] == (1, 1)
