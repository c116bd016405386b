"""Tests for building and traversing deep trees within a single task."""

import numpy as np
import pyarrow as pa
import pytest

from cohortwise.functions.arrays import numbered
from cohortwise.functions.trees import TreeEnsemble
from cohortwise.operators.growth import TreeGroupBuilder


def test_subtree_builds_pure_leaves_without_traversing_from_root(monkeypatch):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(2000, 2))
    labels = rng.integers(0, 3, 2000)
    rows = pa.table(
        {
            "x1": values[:, 0],
            "x2": values[:, 1],
            "cluster": labels,
            "drawn": np.ones(2000, int),
        }
    )
    with monkeypatch.context() as patch:
        patch.delattr(TreeEnsemble, "reached")
        subtree = TreeGroupBuilder.subtree(
            rows, ["x1", "x2"], np.arange(3), np.bincount(labels) * 1.0, (0,)
        )
    tree = TreeEnsemble(
        np.array([0]),
        subtree["depth"],
        subtree["feature"],
        subtree["cut"],
        subtree["left"],
    )
    label_by_leaf = dict(zip(subtree["leaf"], subtree["label"]))
    assert tree.depth > 16 and len(label_by_leaf) == len(subtree["leaf"])
    assert [
        label_by_leaf[leaf] for leaf in tree.reached(values, tree.roots)[0]
    ] == labels.tolist()


@pytest.mark.parametrize("step", [1, 2**40, 2**56])
def test_numbered_matches_numpy_unique_for_small_and_large_ids(step):
    cell_ids = np.random.default_rng(0).integers(0, 100, 1000) * step
    for actual, expected in zip(
        numbered(cell_ids), np.unique(cell_ids, return_inverse=True)
    ):
        assert np.array_equal(actual, expected)
