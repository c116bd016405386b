"""Test the surrogate forest on held-out data and its Shapley values against brute-force coalition enumeration."""

import math
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from cohortwise.functions.trees import TreeEnsemble, find_best_splits
from cohortwise.operators import forest as forests
from cohortwise.operators import growth, shapley
from cohortwise.operators.forest import Forest
from cohortwise.operators.recipes import fit_continuous_recipe
from cohortwise.plans.explanation import Surrogate, train_surrogate
from cohortwise.settings import Settings
from tests.tables import to_pandas, make_vector_table

FEATURES = ["unrelated", "constant", "signal", "other"]
PHI = ["phi1", "phi2", "phi3", "phi4"]
SMALL_FOREST = Settings(forest_trees=12, forest_depth=4)


@pytest.fixture(scope="module")
def customers(spark):
    """Customers clustered by one log-scaled feature, with one rare cluster and every tenth row labelled as noise."""
    values = np.random.default_rng(0).lognormal(3, 2, (800, 4))
    values[:, 1] = 5
    clusters = np.array([2, 5, 9], dtype=np.int32)[
        np.digitize(values[:, 2], np.quantile(values[:, 2], [0.6, 0.95]))
    ]
    clusters[::10] = -1
    return make_vector_table(spark, values, cluster=clusters).toDF(
        "customer_id", *FEATURES, "cluster"
    )


@pytest.fixture(scope="module")
def recipe(customers):
    return fit_continuous_recipe(customers, FEATURES, ["signal"])


@pytest.fixture(
    scope="module",
    params=[forests.GROUP_VALUES, 100],
    ids=["one group", "several groups"],
)
def surrogate(customers, recipe, request) -> Surrogate:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(forests, "GROUP_VALUES", request.param)
        trained = train_surrogate(customers, ["customer_id"], recipe, SMALL_FOREST)
    assert trained.forest.n_trees == 12 and (len(trained.forest.groups) > 1) == (
        request.param == 100
    )
    return trained


def _coalition_value(
    forest: Forest, bins: np.ndarray, coalition: set[int]
) -> np.ndarray:
    """Predict from the coalition's features, averaging both branches of other splits by training weight."""

    def predict_node(trees: TreeEnsemble, node: int) -> np.ndarray:
        left = trees.left[node]
        feature = trees.feature[node]
        if left == node:
            leaf_slice = slice(trees.first[node], trees.first[node + 1])
            return np.bincount(
                trees.classes[leaf_slice],
                trees.shares[leaf_slice],
                len(forest.clusters),
            )
        if feature in coalition:
            return predict_node(trees, left + int(bins[feature] > trees.cut[node]))
        return (
            sum(
                trees.weight[child] * predict_node(trees, child)
                for child in (left, left + 1)
            )
            / trees.weight[node]
        )

    groups = [TreeEnsemble(*group.value) for group in forest.groups]
    return np.mean(
        [predict_node(trees, root) for trees in groups for root in trees.roots], axis=0
    )


@given(st.integers(0, 1000))
@settings(deadline=None, database=None)
def test_sparse_histogram_splits_maximize_gini_gain(seed):
    rng = np.random.default_rng(seed)
    histogram = rng.random((3, 2, 4, 6)) * (rng.random((3, 2, 4, 6)) < rng.random())

    def purity(weights: np.ndarray) -> np.ndarray:
        return np.square(weights).sum(axis=2) / np.maximum(weights.sum(axis=2), 1e-300)

    left = histogram.cumsum(axis=3)
    gains = purity(left) + purity(left[..., -1:] - left) - purity(left[..., -1:])
    feature, split_bin, gain = find_best_splits(
        np.flatnonzero(histogram), histogram[histogram > 0], histogram.shape
    )
    np.testing.assert_allclose(gain, gains.max(axis=(1, 2)), atol=1e-8)
    np.testing.assert_allclose(
        gain, gains[np.arange(3), feature, np.minimum(split_bin, 5)], atol=1e-8
    )


def test_shapley_values_match_brute_force(surrogate):
    _assert_matches_exact_shap(surrogate)


def test_full_depth_trees_have_pure_leaves_and_exact_shapley_values(spark, monkeypatch):
    """Explain 11 interleaved clusters in batches of four, with so few rows that some leaves skip the lookup table."""
    monkeypatch.setattr(growth, "SUBTREE_ROWS", 150)
    monkeypatch.setattr(forests, "GROUP_VALUES", 1000)
    monkeypatch.setattr(shapley, "ROWS_AT_ONCE", 16)
    monkeypatch.setattr(shapley, "VALUES_AT_ONCE", 1)
    values = np.random.default_rng(1).normal(size=(600, 4))
    clusters = (3 * (values[:, 0] + values[:, 1] * values[:, 2])).astype(np.int32) % 11
    df = make_vector_table(spark, values, cluster=clusters).toDF(
        "customer_id", *FEATURES, "cluster"
    )
    full_depth_settings = Settings(forest_trees=4, forest_full_depth=True)
    surrogate = train_surrogate(
        df, ["customer_id"], fit_continuous_recipe(df, FEATURES), full_depth_settings
    )
    groups = list(surrogate.forest.each_group())
    assert len(groups) > 1 and all((trees.shares == 1).all() for trees in groups)
    _assert_matches_exact_shap(surrogate)

    predictions = to_pandas(surrogate.forest.with_prediction(surrogate.members))
    accuracy = (
        (predictions["predicted_cluster"] == predictions["cluster"])
        .groupby(predictions["split"])
        .mean()
    )
    assert accuracy["train"] > 0.8 > accuracy["test"] > 0.15


def _assert_matches_exact_shap(surrogate: Surrogate) -> None:
    forest = surrogate.forest
    shap_df = shapley.shapley_values(forest, surrogate.held_out, ["customer_id"])
    assert "Aggregate" not in shap_df._jdf.queryExecution().executedPlan().toString()
    result = to_pandas(shap_df, "customer_id", "target_cluster")
    binned = to_pandas(forest.binning.apply(surrogate.held_out)).set_index(
        "customer_id"
    )[forest.binning.columns]
    for customer_id, bins in zip(binned.index[:12], binned.to_numpy()):
        value = {
            c: _coalition_value(forest, bins, set(c))
            for size in range(5)
            for c in combinations(range(4), size)
        }
        expected = [
            sum(
                (value[tuple(sorted({*c, j}))] - value[c]) / (4 * math.comb(3, len(c)))
                for c in value
                if j not in c
            )
            for j in range(4)
        ]
        actual = result[result["customer_id"] == customer_id]
        np.testing.assert_allclose(actual[PHI].T, expected, atol=1e-12)
        np.testing.assert_allclose(
            actual[["base_value", "probability"]].T,
            [value[()], value[0, 1, 2, 3]],
            atol=1e-12,
        )
    count, means = shapley.mean_absolute_attributions(forest, surrogate.held_out)
    assert count == len(binned)
    np.testing.assert_allclose(means, result[PHI].abs().mean(), atol=1e-12)


def test_single_cluster_has_zero_importances_and_sampling_preserves_test_set(
    customers, recipe
):
    members = customers.where("cluster = 5")
    sample_settings = replace(SMALL_FOREST, explain_sample_size=40)
    model = train_surrogate(members, ["customer_id"], recipe, sample_settings)
    n_test = math.ceil(members.count() / 4)
    assert [row["importance"] for row in model.importances()] == [0] * 4
    assert [
        (row["n_test"], row["mean_abs_attribution"])
        for row in model.attribution_summary()
    ] == [(n_test, 0)] * 4
