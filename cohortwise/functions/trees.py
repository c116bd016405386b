"""Sparse decision trees that store only reached nodes and the classes present in each leaf."""

from typing import NamedTuple

import numpy as np

from cohortwise.functions.arrays import numbered, concat_ranges

# Sentinel split threshold for leaf nodes; no bin index exceeds it.
NO_SPLIT = np.iinfo(np.int32).max

# Minimum gain required to split, so that floating-point error is not mistaken for an improvement.
_MIN_GAIN = 1e-9

# Rows that have reached a leaf are dropped from the traversal every this many steps.
_STEPS_PER_BATCH = 8


class Leaves(NamedTuple):
    """Path conditions per leaf and feature: the interval (``low``, ``high``] and its weight fraction, ``share``."""

    low: np.ndarray
    high: np.ndarray
    share: np.ndarray


class TreeEnsemble(NamedTuple):
    """An ensemble of trees stored in flat arrays with one entry per node.

    A row moves to ``left`` + 1 if its value for the node's ``feature`` exceeds ``cut``, and to ``left`` otherwise. A
    leaf's ``left`` points to itself. ``cut`` holds integer bin indices or real-valued thresholds. A leaf's classes and
    their proportions are stored in ``classes`` and ``shares``, starting at offset ``first``.
    """

    roots: np.ndarray
    depth: int
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    weight: np.ndarray | None = None
    first: np.ndarray | None = None
    classes: np.ndarray | None = None
    shares: np.ndarray | None = None

    def reached(self, rows: np.ndarray, roots: np.ndarray) -> np.ndarray:
        """Return the leaf index each row reaches from each root, with shape (n_roots, n_rows)."""
        node = np.repeat(roots, len(rows))
        values = np.ascontiguousarray(rows, self.cut.dtype).ravel()
        leaves = node
        active = np.arange(len(node))
        row_starts = np.tile(np.arange(len(rows)) * rows.shape[1], len(roots))
        for step in range(1, self.depth + 1):
            node = self.left.take(node) + (
                values.take(row_starts + self.feature.take(node)) > self.cut.take(node)
            )
            if step % _STEPS_PER_BATCH == 0:
                leaves[active] = node
                non_leaf = np.flatnonzero(self.left.take(node) != node)
                node = node.take(non_leaf)
                active = active.take(non_leaf)
                row_starts = row_starts.take(non_leaf)
        leaves[active] = node
        return leaves.reshape(len(roots), len(rows))

    def contents(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the leaves' class distributions as parallel arrays: index into ``leaves``, class and proportion."""
        counts = self.first.take(leaves + 1) - self.first.take(leaves)
        entries = concat_ranges(self.first.take(leaves), counts)
        return (
            np.repeat(np.arange(len(leaves)), counts),
            self.classes.take(entries),
            self.shares.take(entries),
        )

    def parents(self) -> np.ndarray:
        """Return each node's parent index, or -1 for a root."""
        parents = np.full(len(self.left), -1)
        internal = np.flatnonzero(self.left != np.arange(len(self.left)))
        parents[self.left[internal]] = parents[self.left[internal] + 1] = internal
        return parents

    def paths(self, leaves: np.ndarray, parents: np.ndarray, n_features: int) -> Leaves:
        """Return the per-feature bounds and weight fractions along each leaf's path to its root."""
        low, high, share = (
            np.full((len(leaves), n_features), value)
            for value in (-np.inf, np.inf, 1.0)
        )
        rows, node = np.arange(len(leaves)), leaves
        while (has_parent := parents[node] >= 0).any():
            rows = rows[has_parent]
            child = node[has_parent]
            node = parents[node[has_parent]]
            idx = (rows, self.feature[node])
            is_right = child > self.left[node]
            low[idx] = np.maximum(low[idx], np.where(is_right, self.cut[node], -np.inf))
            high[idx] = np.minimum(
                high[idx], np.where(is_right, np.inf, self.cut[node])
            )
            share[idx] *= self.weight[child] / self.weight[node]
        return Leaves(low, high, share)


def find_best_splits(
    cells: np.ndarray, weights: np.ndarray, shape: tuple[int, ...]
) -> tuple[np.ndarray, ...]:
    """Return each node's best candidate feature, threshold and Gini gain; ``NO_SPLIT`` and 0 if no split has a gain.

    ``cells`` holds the sorted flat indices of the non-empty cells of a histogram with ``shape`` (node, candidate,
    class, bin). A child's purity is its sum of squared class weights divided by its total weight. These sums are
    accumulated from each cell's contribution.
    """
    n_nodes, n_candidates, n_classes, n_bins = shape
    candidate = np.zeros(n_nodes, int)
    threshold = np.full(n_nodes, NO_SPLIT)
    gain = np.zeros(n_nodes)
    if len(cells) == 0:
        return candidate, threshold, gain
    class_left, class_right = _compute_split_sums(weights, cells // n_bins)
    splits, split_idx = numbered(
        cells // (n_classes * n_bins) * n_bins + cells % n_bins
    )
    left, right = _compute_split_sums(np.bincount(split_idx, weights), splits // n_bins)
    left_sq, rest_sq = _compute_split_sums(
        np.bincount(split_idx, weights * (2 * class_left - weights)), splits // n_bins
    )
    _, right_sq = _compute_split_sums(
        np.bincount(split_idx, weights * (2 * class_right + weights)), splits // n_bins
    )
    gains = (
        left_sq / left
        + right_sq / np.where(right > 0, right, 1)
        - (left_sq + rest_sq) / (left + right)
    )

    eligible = np.flatnonzero(gains > _MIN_GAIN)
    max_gain = np.zeros(n_nodes)
    split_nodes = splits[eligible] // (n_candidates * n_bins)
    rounded_gains = gains[eligible].round(9)
    np.maximum.at(max_gain, split_nodes, rounded_gains)
    eligible = eligible[rounded_gains == max_gain[split_nodes]]
    ranked = eligible[
        np.lexsort((np.abs(left - right)[eligible], -gains[eligible].round(9)))
    ]
    node, best = np.unique(splits[ranked] // (n_candidates * n_bins), return_index=True)
    candidate[node], threshold[node] = np.divmod(
        splits[ranked[best]] % (n_candidates * n_bins), n_bins
    )
    gain[node] = gains[ranked[best]]
    return candidate, threshold, gain


def _compute_split_sums(
    values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inclusive prefix sums and exclusive suffix sums within each run of equal keys."""
    totals = np.cumsum(values)
    ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], True))
    lengths = np.diff(ends, prepend=-1)
    return (
        totals - np.repeat(np.append(0, totals[ends[:-1]]), lengths),
        np.repeat(totals[ends], lengths) - totals,
    )
