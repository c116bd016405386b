"""Test feature recipes on hand-written data and check their projections against NumPy."""

import math

import numpy as np
import pytest

from cohortwise.columns import FEATURES, MONETARY_FEATURES
from cohortwise.operators.recipes import fit_binned_recipe, fit_continuous_recipe
from cohortwise.queries import features
from cohortwise.runtime import create_local_dataframe
from cohortwise.sources.models import load_recipe, save_recipe
from tests import brute_force
from tests.tables import build_robust_scaled_vectors, to_pandas


@pytest.fixture(scope="module")
def table(spark):
    rows = [
        (0, 1.0, 0.1, None, -5.0),
        (1, 2.0, 0.1, math.nan, 0.0),
        (2, 3.0, 0.1, math.inf, math.e - 1),
        (3, 10.0, 0.1, None, None),
    ]
    return create_local_dataframe(
        spark,
        rows,
        "id int, plain double, constant double, empty double, losses double",
    )


def _apply_recipe(recipe, df) -> np.ndarray:
    return to_pandas(recipe.apply(df))[list(recipe.dims)].to_numpy().T


@pytest.mark.parametrize(
    ("scaler", "expected"),
    [
        ("robust", [-0.5, -1 / 6, 1 / 6, 2.5]),
        ("standard", np.array([-3, -2, -1, 6]) / math.sqrt(12.5)),
    ],
)
def test_scalers_interpolate_and_map_constant_or_empty_columns_to_zero(
    table, scaler, expected
):
    scaled, *zero_variance = _apply_recipe(
        fit_continuous_recipe(table, ["plain", "constant", "empty"], scaler=scaler),
        table,
    )
    np.testing.assert_allclose(scaled, expected)
    assert not np.any(zero_variance)


def test_median_imputation_precedes_log_transform(spark, table):
    recipe = fit_continuous_recipe(
        table, ["losses", "plain"], ["losses", "plain"], scaler="none"
    )
    assert [feature.fill_value for feature in recipe.features] == [0.0, 2.5]
    np.testing.assert_allclose(_apply_recipe(recipe, table)[0], [0, 0, 1, 0])


def test_binning_drops_duplicate_edges_and_encodes_unseen_bins_as_zeros(spark):
    train_df = create_local_dataframe(
        spark,
        [(0.0, 0.0)] * 4 + [(10.0, 0.0)] * 3 + [(10.0, 5.0)],
        "apart double, tied double",
    )
    recipe = fit_binned_recipe(train_df, ["apart", "tied"], bins=4)
    assert [feature.edges for feature in recipe.features] == [[0, 5, 10], [0, 5]]
    sparse_recipe = fit_binned_recipe(
        train_df.distinct().where("tied = 0"), ["apart"], bins=4
    )
    unseen_df = create_local_dataframe(
        spark, [(-99.0,), (4.0,), (99.0,)], "apart double"
    )
    assert [row.hot1 for row in sparse_recipe.with_indicators(unseen_df).collect()] == [
        0,
        None,
        1,
    ]
    assert _apply_recipe(sparse_recipe, unseen_df).T.tolist() == [
        [1, 0],
        [0, 0],
        [0, 1],
    ]


def test_whitening_drops_zero_variance_components(table, output):
    collinear_df = table.selectExpr("*", "2 * plain AS twice")
    recipe = fit_continuous_recipe(collinear_df, ["plain", "twice", "losses"], whiten=3)
    np.testing.assert_allclose(
        np.cov(_apply_recipe(recipe, collinear_df)), np.eye(2), atol=1e-12
    )
    save_recipe(output, recipe)
    assert load_recipe(output) == recipe
    assert fit_continuous_recipe(
        table, ["constant"], whiten=0.95
    ).projection.shares == [0.0]


def test_whitened_features_match_numpy_svd(spark, book_dir, sql):
    vectors = build_robust_scaled_vectors(
        sql("FROM customer_export"), MONETARY_FEATURES
    )
    vectors -= vectors.mean(axis=0)
    _, singular_values, axes = np.linalg.svd(vectors, full_matrices=False)
    variance_ratios = singular_values**2 / np.sum(singular_values**2)
    n_components = np.argmax(np.cumsum(variance_ratios) > 0.95) + 1
    scores = vectors @ brute_force.normalize_axis_signs(axes)[:n_components].T
    result = to_pandas(
        features.whitened_features(spark, book_dir), "customer_id", "component"
    )
    np.testing.assert_allclose(
        result["score"], (scores / scores.std(axis=0, ddof=1)).ravel(), atol=1e-9
    )
    np.testing.assert_allclose(
        result["variance_share"][:n_components], variance_ratios[:n_components]
    )


def test_svd_features_match_numpy_svd(spark, book, book_dir):
    recipe = fit_binned_recipe(book.export, bins=5)
    indicators = _apply_recipe(recipe, book.export).T
    _, singular_values, axes = np.linalg.svd(indicators, full_matrices=False)
    expected = (
        indicators
        @ brute_force.normalize_axis_signs(axes).T
        * (singular_values > 1e-6 * singular_values[0])
    )[:, :18]
    scores = to_pandas(
        features.svd_features(spark, book_dir), "customer_id", "component"
    )["score"].to_numpy()
    np.testing.assert_allclose(scores, expected.ravel(), atol=1e-9)
    assert not scores[expected.ravel() == 0].any()


def test_approximate_statistics_are_within_rank_error(spark, book_dir, sql):
    def assert_near_quantile(
        estimate: float, values: np.ndarray, probability: float
    ) -> None:
        rank_error = 0.001 + 2 / len(values)
        low, high = np.quantile(
            values, [probability - rank_error, probability + rank_error]
        )
        assert low - 1e-12 <= estimate <= high + 1e-12

    export = sql("FROM customer_export")
    statistics = features.recipe_statistics_approx(spark, book_dir).collect()
    assert [row.feature for row in statistics] == list(FEATURES)
    for row in statistics:
        raw = export[row.feature].to_numpy(float)
        assert row.n_present == np.isfinite(raw).sum()
        assert_near_quantile(row.fill_value, raw[np.isfinite(raw)], 0.5)
        imputed = np.where(np.isfinite(raw), raw, row.fill_value)
        for estimate, probability in (
            (row.p25, 0.25),
            (row.center_value, 0.5),
            (row.p75, 0.75),
        ):
            assert_near_quantile(
                estimate,
                np.log1p(imputed.clip(0)) if row.take_log else imputed,
                probability,
            )
        assert row.scale_value == (row.p75 - row.p25 or 1)
