"""Test jobs with thousands of clusters and with per-cluster data too large to collect to the driver."""

from dataclasses import astuple
from pathlib import Path

import numpy as np
import pytest

from cohortwise import runtime
from cohortwise.operators import (
    confidence,
    joins,
    neighbours,
    quality,
    scoring,
    search,
    silhouette,
)
from cohortwise.operators.stored_centres import StoredCentres
from cohortwise.plans.diagnostics import run_diagnostics
from cohortwise.plans.segmentation import segment, write_run
from cohortwise.settings import Settings
from cohortwise.sources.runs import SavedRun
from tests import brute_force
from tests.tables import (
    DIMS,
    assert_same_rows,
    make_blobs,
    to_pandas,
    make_vector_table,
    read_output_csv,
)


def test_distributed_and_collected_summaries_give_same_scores(spark, monkeypatch):
    vectors, labels = make_blobs([1500, 1, *[20] * 40], width=6)
    vectors[:, 2:] /= 10
    vectors[::3], labels[::50] = vectors[0], 5
    df = runtime.checkpoint(
        make_vector_table(spark, vectors, cluster=labels, weight=1, part=labels % 2)
    )

    def compute_scores() -> tuple:
        estimators = silhouette.fit_estimators(df, DIMS, by="part")
        rows = to_pandas(
            silhouette.with_silhouette(df, DIMS, estimators, by="part"), "customer_id"
        )
        return rows["silhouette_score"], astuple(quality.score_clusters(df, DIMS, 42))

    collected_scores = compute_scores()
    monkeypatch.setattr(runtime, "MODEL_ROWS", 10)
    monkeypatch.setattr(silhouette, "BLOCK_CLUSTERS", 8)
    monkeypatch.setattr(search, "ROWS_PER_TASK", 400)
    for actual, expected in zip(compute_scores(), collected_scores):
        np.testing.assert_allclose(actual, expected, atol=1e-6)
    assert collected_scores[1][-1] == pytest.approx(
        brute_force.davies_bouldin(vectors, labels)
    )


def test_nearest_centre_search_matches_brute_force(spark, monkeypatch):
    """Cover distance ties from integer coordinates, extreme outliers and near-zero cluster variances."""
    monkeypatch.setattr(neighbours, "MIN_BLOCK_POINTS", 1)
    rng = np.random.default_rng(0)
    positions = rng.permutation(np.unique(rng.integers(-3, 4, (700, 6)), axis=0))[
        :600
    ].astype(float)
    points = rng.integers(-3, 4, (600, 6)) * 1.0
    labels = rng.integers(-1, 1300, 600, np.int32)
    points[::20] *= 1e5
    variances = rng.choice([1e-6, 0.05, 0.2], (600, 6))
    centres = scoring.Centres(list(range(0, 1200, 2)), positions)
    members = make_vector_table(spark, points, cluster=labels)

    search_result = to_pandas(scoring.with_center_distances(members, centres))
    stored_result = runtime.stage(
        scoring.with_center_distances(
            members, StoredCentres(centres.table(spark), DIMS, 600)
        )
    )
    assert 0 < search_result["dist_assigned"].count() < 600
    assert_same_rows(stored_result, search_result)

    variance_columns = dict(zip(confidence.get_variance_columns(centres), variances.T))
    dispersion = make_vector_table(
        spark, positions, cluster=np.int32(centres.clusters), **variance_columns
    )
    with monkeypatch.context() as patch:
        patch.setattr(runtime, "BROADCAST_ROWS", 100)
        patch.setattr(joins, "HOT_KEY_ROWS", 2)
        assignments = to_pandas(
            confidence.with_soft_assignment(
                stored_result.dropna(), centres, dispersion, temperature=2
            )
        )
    sq_dists = (
        np.square(points[assignments["customer_id"], None] - positions) / variances
    ).sum(axis=2)
    softmax_weights = np.exp((sq_dists.min(axis=1, keepdims=True) - sq_dists) / 4)
    np.testing.assert_allclose(
        assignments["confidence_prob"], 1 / softmax_weights.sum(axis=1), atol=5.1e-7
    )
    selected_sq_dists = np.take_along_axis(
        sq_dists,
        assignments[["cluster", "nearest_other_cluster", "alt_label_from_prob"]].values
        // 2,
        1,
    )
    np.testing.assert_allclose(
        selected_sq_dists.T,
        [
            assignments["mahalanobis_first"] ** 2,
            assignments["mahalanobis_second"] ** 2,
            sq_dists.min(1),
        ],
    )
    assert assignments["confidence_prob"].between(0.01, 0.99).mean() > 0.1

    monkeypatch.setattr(scoring, "SQL_CENTRES", 600)
    assert_same_rows(scoring.with_center_distances(members, centres), search_result)


def test_stored_and_collected_centres_give_same_outputs_and_diagnostics(
    book, output, monkeypatch
):
    settings = Settings.preset(
        "density",
        hdbscan_min_cluster_size=6,
        forest_trees=2,
        forest_depth=1,
        disable_shap=True,
    )

    def run_and_reload(run_dir) -> SavedRun:
        write_run(segment(book.export, settings), run_dir)
        return SavedRun.load(run_dir)

    def collect_diagnostics(saved_run: SavedRun, run_dir) -> list:
        rows = to_pandas(run_diagnostics(book.export, saved_run, run_dir))
        return [
            rows,
            *(
                read_output_csv(run_dir, f"cluster_{name}.csv")
                for name in ("centers", "metadata")
            ),
        ]

    expected_tables = collect_diagnostics(
        run_and_reload(output / "few"), output / "few"
    )
    monkeypatch.setattr(runtime, "MODEL_ROWS", 3)
    saved_run = run_and_reload(output / "many")
    assert isinstance(saved_run.model.centres, StoredCentres)
    for actual, expected in zip(
        collect_diagnostics(saved_run, output / "many"), expected_tables
    ):
        assert_same_rows(actual, expected, tolerance=1e-6)
    assert output.read_json("many/summary.json") == pytest.approx(
        output.read_json("few/summary.json")
    )
    assert output.read_json("many/model.json") == output.read_json("few/model.json")
    file_names = [
        {path.name for path in Path(output.path, run_name).iterdir()}
        for run_name in ("few", "many")
    ]
    assert file_names[0] == file_names[1]
