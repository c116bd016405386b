"""Tests for scoring new rows with a density model, using small blocks so most neighbourhoods cross block boundaries."""

from pathlib import Path

import numpy as np
import pytest

from cohortwise.functions.spatial import find_nearest_point
from cohortwise.operators import neighbours, search
from cohortwise.operators.density.model import DensityModel
from cohortwise.runtime import shared_folder, stage
from tests import brute_force
from tests.tables import to_pandas, make_vector_table

DIMS = ["x1", "x2", "x3"]


def _build_model(
    spark, points: np.ndarray, weights: np.ndarray, min_samples: int
) -> DensityModel:
    model_exprs = (
        "weight",
        "0 AS cluster",
        "1e9D AS core",
        "1e-3D AS join_distance",
        "0.5D AS cluster_end",
    )
    df = make_vector_table(spark, points, weight=weights).selectExpr(
        *DIMS, *model_exprs
    )
    return DensityModel(stage(df), DIMS, min_samples)


@pytest.mark.parametrize("min_samples", [7, 400])
def test_join_distance_of_new_rows_equals_kth_neighbour_distance(
    spark, monkeypatch, min_samples
):
    """The larger ``min_samples`` exceeds the customer count of most blocks."""
    monkeypatch.setattr(neighbours, "MIN_BLOCK_POINTS", 1)
    monkeypatch.setattr(search, "ROWS_PER_TASK", 100)
    rng = np.random.default_rng(0)
    points = rng.standard_t(3, (600, 3))
    weights = np.append(500, rng.integers(1, 4, 599))
    new_points = np.vstack([rng.standard_t(2, (500, 3)), [[1e7, 0, 0]]])
    queries_df = make_vector_table(spark, np.vstack([points[:50], new_points]))
    actual = to_pandas(
        _build_model(spark, points, weights, min_samples).with_strength(queries_df),
        "customer_id",
    )
    distances = np.array(
        [
            np.sort(brute_force.distances_from(point, points).repeat(weights))
            for point in new_points
        ]
    )
    np.testing.assert_allclose(
        actual["neighbour_distance"], np.append(np.zeros(50), distances[:, 0])
    )
    np.testing.assert_allclose(
        actual["join_distance"],
        np.append(np.full(50, 1e-3), distances[:, min_samples - 1]),
    )
    np.testing.assert_allclose(
        actual["strength"], np.minimum(0.5 / actual["join_distance"], 1)
    )


def test_scoring_does_not_write_per_row_neighbours_to_disk(
    spark, tmp_path, monkeypatch
):
    """Stage tables in ``tmp_path`` because other sessions may write to the shared directory."""
    shared_folder(spark)
    scratch_dirs = tmp_path, Path(
        spark.sparkContext.getCheckpointDir().removeprefix("file:")
    )
    monkeypatch.setattr("cohortwise.runtime.shared_folder", lambda _: str(tmp_path))

    def get_disk_usage() -> int:
        return sum(
            file.stat().st_size
            for scratch_dir in scratch_dirs
            for file in scratch_dir.rglob("part-*")
        )

    rng = np.random.default_rng(1)
    model = _build_model(
        spark, rng.normal(size=(2000, 3)), np.ones(2000, dtype=np.int64), 100
    )
    bytes_before = get_disk_usage()
    assert (
        len(
            to_pandas(
                model.with_strength(
                    make_vector_table(spark, rng.normal(size=(8000, 3)))
                )
            )
        )
        == 8000
    )
    assert 0 < get_disk_usage() - bytes_before < 8000 * 200


@pytest.mark.parametrize("width", [1, 6, 12])
def test_nearest_point_is_exact_in_low_and_high_dimensions(width):
    points, queries = np.split(
        np.random.default_rng(2).standard_cauchy((900, width)).round(1), [500]
    )
    distances = np.array(
        [brute_force.distances_from(query, points) for query in queries]
    )
    nearest_indices, min_distances = find_nearest_point(queries, points)
    np.testing.assert_allclose(
        [min_distances, distances[np.arange(400), nearest_indices]],
        [distances.min(axis=1)] * 2,
    )
