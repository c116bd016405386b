"""Test the segmentation job and the jobs that rerun it end to end, from settings to output files."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from cohortwise.columns import LIFETIME_VALUE_COLUMNS
from cohortwise.operators.rows import SkippedSettingWarning
from cohortwise.plans import segmentation
from cohortwise.plans.sweep import run_sweep
from cohortwise.queries.monitoring_sql import EXPORT_REFRESH_MERGE
from cohortwise.settings import Settings
from cohortwise.sources import runs
from tests import brute_force
from tests.tables import (
    make_blobs,
    build_robust_scaled_vectors,
    to_pandas,
    make_vector_table,
    read_output_csv,
    read_classification_report,
)

FAST_SETTINGS = {"forest_trees": 10, "forest_depth": 3}


def _assert_near_optimal_kmeans(
    vectors: np.ndarray,
    labels: np.ndarray,
    k_values: range,
    max_inertia_ratio: float = 1.15,
) -> None:
    k = labels.max() + 1
    assert k in k_values and set(labels) == set(range(k))
    assert (
        np.mean(
            brute_force.nearest_centre(
                vectors, brute_force.cluster_means(vectors, labels)
            )
            == labels
        )
        >= 0.99
    )
    reference_inertia = brute_force.within_squares(
        vectors, brute_force.kmeans(vectors, k)
    )
    assert (
        brute_force.within_squares(vectors, labels)
        <= max_inertia_ratio * reference_inertia
    )


def _read_folder_contents(folder: str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


@pytest.fixture
def unexplained(monkeypatch) -> None:
    """Stub out the explanation step to skip training the surrogate forest, which other tests cover."""
    monkeypatch.setattr(segmentation, "_explanation", lambda *_: {})


def test_loading_unfinished_run_raises(output):
    runs.mark_started(output)
    with pytest.raises(runs.UnfinishedRunError):
        runs.SavedRun.load(output)


def test_ward_recovers_clusters_with_sampled_k_selection_and_silhouette(spark):
    blobs, true_labels = make_blobs([200, 120, 60], width=2)
    settings = Settings(
        features=("a", "b"),
        explanatory=(),
        algorithm="agglomerative",
        k_min=2,
        k_max=4,
        scaler="none",
    )
    settings = replace(
        settings,
        k_select="silhouette",
        kselect_sample_size=150,
        silhouette_sample_size=100,
    )
    df = make_vector_table(spark, blobs + 100 * true_labels[:, None]).toDF(
        "customer_id", "a", "b"
    )
    result = segmentation.segment(df, replace(settings, cast_float32=True))
    assert to_pandas(result.assignments)["cluster"].tolist() == true_labels.tolist()
    assert {
        candidate.quality.n_customers for candidate in result.clustering.search
    } == {150}
    assert (
        result.clustering.quality.n_customers == 380
        and result.clustering.quality.silhouette > 0.9
    )


def test_noise_is_included_in_profiles_but_excluded_from_metrics_and_explanation(
    book, output, sql
):
    settings = Settings.preset("density", hdbscan_min_cluster_size=20, **FAST_SETTINGS)
    segmentation.write_run(segmentation.segment(book.export, settings), output)
    labels = (
        read_output_csv(output, "assignments.csv")
        .sort_values("customer_id")["cluster"]
        .to_numpy()
    )
    vectors = build_robust_scaled_vectors(
        sql("FROM customer_export"), LIFETIME_VALUE_COLUMNS
    )
    assert brute_force.adjusted_rand(labels, brute_force.hdbscan(vectors, 20, 20)) == 1
    assert (
        output.read_json("metrics.json")["n_customers"]
        == np.sum(labels != -1)
        < len(labels)
    )
    assert all(
        -1 in read_output_csv(output, name)["cluster"].tolist()
        for name in ("profiles.csv", "segment_crosstab.csv")
    )
    assert "-1" not in read_classification_report(output)
    assert "- Algorithm used: hdbscan" in Path(output.path_of("report.md")).read_text()


def test_minimal_csv_falls_back_to_kmeans_and_handles_explanation_failure(
    spark, tmp_path, output, monkeypatch
):
    def fail_training(*_):
        raise RuntimeError("no forest today")

    monkeypatch.setattr(segmentation, "train_surrogate", fail_training)
    (tmp_path / "export.csv").write_text(
        "ACTUAL_CLTV\n" + "\n".join(["1", "2", "NA", "3", "100", "101", "5000"])
    )
    with pytest.warns(SkippedSettingWarning):
        settings = Settings(k_min=2, k_max=2, rows_limit=6)
        segmentation.run_segmentation(
            spark, str(tmp_path / "export.csv"), output.path, settings
        )
    assignments = read_output_csv(output, "assignments.csv").sort_values("customer_id")
    assert assignments.to_numpy().tolist() == [
        [0, 0],
        [1, 0],
        [2, 0],
        [3, 0],
        [4, 1],
        [5, 1],
    ]
    assert output.read_json("explanation.json") == {
        "error": "RuntimeError: no forest today"
    }
    assert "- Algorithm used: kmeans" in Path(output.path_of("report.md")).read_text()


def test_sweep_ranks_every_combination(spark, book, output):
    settings = Settings.preset("density", hdbscan_min_cluster_size=20, k_max=5)
    ranked = to_pandas(
        run_sweep(spark, book.path("customer_export"), output.path, settings)
    )
    assert ranked["recipe"].tolist() == ["continuous"] * 3 + ["discretised"] * 3
    assert ranked["algorithm_used"].tolist()[:3] == ["hdbscan", "kmeans", "hdbscan"]
    assert (
        ranked["silhouette"][[0, 3]].tolist() == ranked["silhouette"][[2, 5]].tolist()
    )
    leaderboard = ranked.sort_values(["silhouette", "run_id"], ascending=[False, True])
    assert leaderboard["leaderboard_rank"].tolist() == [1, 2, 3, 4, 5, 6]
    assert (
        read_output_csv(output, "sweep_summary.csv")["run_id"].tolist()
        == leaderboard["run_id"].tolist()
    )
    with pytest.raises(ValueError, match="Unknown algorithm 'spectral'"):
        run_sweep(
            spark,
            "unread.csv",
            output.path,
            settings,
            algorithms=["kmeans", "spectral"],
        )


def test_arguments_override_settings_file(tmp_path):
    (tmp_path / "run.json").write_text(
        json.dumps({"k_min": 4, "k_max": 8, "log1p": ["ACTUAL_CLTV"]})
    )
    assert Settings.from_file(tmp_path / "run.json", k_max=5) == Settings(
        k_min=4, k_max=5, log1p="actual_cltv"
    )
    with pytest.raises(ValueError, match="Unknown settings: k_mx"):
        Settings.from_file(tmp_path / "run.json", k_mx=5)
    with pytest.raises(ValueError, match="Unknown recipe"):
        Settings(recipe="raw")


def test_loads_settings_from_yaml(tmp_path):
    pytest.importorskip("yaml")
    (tmp_path / "run.yaml").write_text(
        "id_col: CUSTOMER_ID\nscaler: standard\nhdbscan_min_samples: null\nfeatures:\n"
    )
    assert Settings.from_file(str(tmp_path / "run.yaml")) == Settings(scaler="standard")
