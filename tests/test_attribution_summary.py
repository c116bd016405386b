"""Tests for the mean absolute Shapley values of a forest trained on many small clusters."""

import numpy as np

from cohortwise.operators import forest as forests
from cohortwise.operators import shapley
from tests.tables import to_pandas, make_vector_table


def test_attribution_sums_over_many_clusters_are_exact_with_few_explained_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(forests, "GROUP_VALUES", 12_000)
    rng = np.random.default_rng(0)
    clusters = np.arange(6000, dtype=np.int32) % 100
    values = np.column_stack(np.divmod(clusters, 10)) + rng.uniform(0, 1, (6000, 2))
    df = make_vector_table(spark, values, cluster=clusters)
    forest = forests.fit_forest(df, ["x1", "x2"], trees=4, depth=5)
    binned_rows = to_pandas(forest.binning.apply(df))[forest.binning.columns].to_numpy()
    expected = sum(
        np.abs(phi).sum(axis=(0, 1))
        for _, phi in shapley._iter_attributions(forest, binned_rows)
    )
    count, means = shapley.mean_absolute_attributions(forest, df)
    assert count == 6000 and len(forest.groups) > 1
    np.testing.assert_allclose(means, expected / (6000 * 100), rtol=1e-10)

    batch_sizes, original_credit = [], shapley._credit
    monkeypatch.setattr(
        shapley,
        "_credit",
        lambda *args: batch_sizes.append(len(args[2])) or original_credit(*args),
    )
    np.testing.assert_allclose(
        sum(
            shapley._sum_attributions_by_cluster(forest, binned_rows, np.ones(6000), 7)
        ),
        expected,
        rtol=1e-10,
    )
    assert max(batch_sizes) < len(np.unique(binned_rows, axis=0)) / 5
