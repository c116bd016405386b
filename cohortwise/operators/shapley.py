"""Exact Shapley values for a forest's predicted probabilities (path-dependent TreeSHAP, Lundberg et al., 2020).

At a split on an absent feature, both branches are followed in proportion to their training weight. A leaf's
contribution to the prediction is then a product with one factor per feature, and depends only on which of
the leaf's path conditions a row satisfies. Each leaf therefore gets a small lookup table indexed by a bitmask
of those conditions, which reduces explaining rows to a lookup and a matrix product.

A leaf contributes only to the clusters it contains. Each task therefore processes clusters in batches and
visits only their leaves across all trees, computing the final values without a shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortwise.functions.arrays import (
    chunks,
    column,
    groups,
    columns_to_matrix,
    matrix_to_columns,
    numbered,
    iter_row_slices,
)
from cohortwise.functions.trees import Leaves, TreeEnsemble
from cohortwise.operators.forest import Forest
from cohortwise.operators.points import deduplicate_points, sum_over_partitions
from cohortwise.runtime import spread, stage

# Batch limits per task: the number of rows, and the number of Shapley values, which determines the clusters per batch.
ROWS_AT_ONCE = 8192
VALUES_AT_ONCE = 1 << 22

# Above SMALL_CLUSTER_COUNT, summaries process one cluster at a time, loading up to _LEAF_BATCH_SIZE leaves per batch.
SMALL_CLUSTER_COUNT = 64
_LEAF_BATCH_SIZE = 1 << 19


def shapley_values(
    forest: Forest, vectors: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``probability``, ``base_value`` and Shapley values ``phi1`` to ``phid`` per key and ``target_cluster``."""
    feature_columns = forest.binning.columns
    value_columns = [
        "probability",
        "base_value",
        *(f"phi{i}" for i in range(1, len(feature_columns) + 1)),
    ]

    def explain_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _iter_row_batches(chunks(batches)):
            rows = columns_to_matrix(table, feature_columns)
            row_idx, class_idx, votes = forest.votes(rows)
            for block, phi in _iter_attributions(forest, rows):
                probability = np.zeros(phi.shape[:2])
                in_block = (block.start <= class_idx) & (class_idx < block.stop)
                probability[class_idx[in_block] - block.start, row_idx[in_block]] = (
                    votes[in_block]
                )
                base_values = np.broadcast_to(
                    forest.base_values[block, None], probability.shape
                )
                values = np.dstack([probability, base_values, phi]).reshape(
                    -1, len(value_columns)
                )
                key_table = table.select(keys).take(
                    np.tile(np.arange(len(table)), len(block))
                )
                result_columns = {
                    "target_cluster": forest.clusters[block].repeat(len(table))
                } | matrix_to_columns(value_columns, values)
                yield from pa.table(
                    [*key_table.columns, *result_columns.values()],
                    [*keys, *result_columns],
                ).to_batches()

    binned_df = spread(
        stage(forest.binning.apply(vectors).select(*keys, *feature_columns))
    )
    schema = [
        binned_df.select(*keys).schema.toDDL(),
        "target_cluster int",
        *(f"{name} double" for name in value_columns),
    ]
    return binned_df.mapInArrow(explain_partition, ", ".join(schema))


def mean_absolute_attributions(
    forest: Forest, vectors: DataFrame
) -> tuple[int, np.ndarray]:
    """Return the row count and each feature's mean absolute Shapley value over rows and clusters.

    Rows in the same bins have identical values, so binned rows are deduplicated first. Each task returns
    only its row count and one sum per feature.
    """
    feature_columns = forest.binning.columns

    def compute_partial_sums(tables: Iterable[pa.Table]) -> Iterator[np.ndarray]:
        cluster_batch_size = _clusters_per_batch(forest)
        for table in tables if cluster_batch_size else _iter_row_batches(tables):
            weight, rows = column(table, "weight"), columns_to_matrix(
                table, feature_columns
            )
            if cluster_batch_size:
                partial_sums = _sum_attributions_by_cluster(
                    forest, rows, weight, cluster_batch_size
                )
            else:
                partial_sums = (
                    weight @ np.abs(phi).sum(axis=0)
                    for _, phi in _iter_attributions(forest, rows)
                )
            yield np.append(
                weight.sum(), sum(partial_sums, np.zeros(len(feature_columns)))
            )

    totals = sum_over_partitions(
        deduplicate_points(forest.binning.apply(vectors), feature_columns),
        1 + len(feature_columns),
        compute_partial_sums,
    )
    return int(totals[0]), totals[1:] / max(totals[0] * len(forest.clusters), 1)


def _clusters_per_batch(forest: Forest) -> int:
    """Return how many clusters' leaves, across all trees, fit in a batch; 0 if there are few clusters or one does not fit."""
    if len(forest.clusters) <= SMALL_CLUSTER_COUNT:
        return 0
    leaf_counts = sum(
        np.bincount(trees.classes, minlength=len(forest.clusters))
        for trees in forest.each_group()
    )
    return _LEAF_BATCH_SIZE // max(int(leaf_counts.max()), 1)


def _sum_attributions_by_cluster(
    forest: Forest, rows: np.ndarray, weight: np.ndarray, cluster_batch_size: int
) -> Iterator[np.ndarray]:
    """Yield each cluster's weighted sum of absolute Shapley values per feature.

    A small cluster's leaves have tight bounds, so most rows fall into a few grid cells. Rows on the same side of
    every bound have identical values, so only one representative row per cell is explained.
    """
    levels = [np.unique(values, return_inverse=True) for values in rows.T]
    for start in range(0, len(forest.clusters), cluster_batch_size):
        classes, shares, *leaf_fields = _gather_class_leaves(
            forest, range(start, start + cluster_batch_size), len(levels)
        )
        for _, leaf_idx in groups(classes):
            cell_ids = _cells(
                Leaves(*(field[leaf_idx] for field in leaf_fields)), levels
            )
            representative_idx = np.empty(cell_ids.max() + 1, np.int64)
            representative_idx[cell_ids] = np.arange(len(rows))
            representative_inputs = (
                rows[representative_idx],
                [
                    (values, inverse.take(representative_idx))
                    for values, inverse in levels
                ],
            )
            phi = 0
            for leaf_slice in iter_row_slices(
                len(leaf_idx),
                min(2 ** len(levels), len(representative_idx)) * len(levels),
            ):
                phi += _credit(
                    Leaves(*(field[leaf_idx[leaf_slice]] for field in leaf_fields)),
                    shares[None, leaf_idx[leaf_slice]],
                    *representative_inputs,
                )[0]
            yield np.bincount(cell_ids, weight) @ np.abs(phi) / forest.n_trees


def _gather_class_leaves(forest: Forest, block: range, width: int) -> list[np.ndarray]:
    """Return arrays of classes, class probabilities and ``Leaves`` fields for the classes in ``block``, across all trees."""
    group_arrays = []
    for trees in forest.each_group():
        entry_idx = np.flatnonzero(
            (block.start <= trees.classes) & (trees.classes < block.stop)
        )
        leaves = trees.paths(
            np.searchsorted(trees.first, entry_idx, "right") - 1, trees.parents(), width
        )
        group_arrays.append(
            (trees.classes[entry_idx], trees.shares[entry_idx], *leaves)
        )
    return list(map(np.concatenate, zip(*group_arrays)))


def _cells(leaves: Leaves, levels: list[tuple]) -> np.ndarray:
    """Return dense, zero-based grid cell IDs. Rows share a cell if no leaf bound separates them."""
    cell_ids, n_cells = 0, 1
    for (values, inverse), low, high in zip(levels, leaves.low.T, leaves.high.T):
        interval_idx = np.searchsorted(np.union1d(low, high), values)
        n_intervals = int(interval_idx[-1] - interval_idx[0]) + 1
        if (n_cells * n_intervals).bit_length() > 62:
            cell_ids = numbered(cell_ids)[1]
            n_cells = len(inverse)
        cell_ids = cell_ids + ((interval_idx - interval_idx[0]) * n_cells).take(inverse)
        n_cells = n_cells * n_intervals
    if n_cells > 4 * len(cell_ids):
        return numbered(cell_ids)[1]
    return (np.cumsum(np.bincount(cell_ids) > 0) - 1).take(cell_ids)


def _iter_row_batches(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    return (
        table.slice(start, ROWS_AT_ONCE)
        for table in tables
        for start in range(0, len(table), ROWS_AT_ONCE)
    )


def _iter_attributions(
    forest: Forest, rows: np.ndarray
) -> Iterator[tuple[range, np.ndarray]]:
    """Yield each block of classes with its final Shapley values, indexed by class, row and feature."""
    levels = [np.unique(values, return_inverse=True) for values in rows.T]
    for class_slice in iter_row_slices(len(forest.clusters), rows.size, VALUES_AT_ONCE):
        block = range(len(forest.clusters))[class_slice]
        phi = np.zeros((len(block), *rows.shape))
        for trees in forest.each_group():
            for leaves, classes, shares in _iter_leaf_batches(
                trees, block, *rows.shape
            ):
                phi[classes - block.start] += _credit(leaves, shares, rows, levels)
        yield block, phi / forest.n_trees


def _iter_leaf_batches(
    trees: TreeEnsemble, block: range, n_rows: int, width: int
) -> Iterator[tuple[Leaves, np.ndarray, np.ndarray]]:
    """Yield batches of leaves containing classes in ``block``, with those classes and their probability matrix.

    Leaves are sorted by their first class to keep the number of matrix rows small.
    """
    entry_idx = np.flatnonzero(
        (block.start <= trees.classes) & (trees.classes < block.stop)
    )
    nodes, first_idx = np.unique(
        np.searchsorted(trees.first, entry_idx, "right") - 1, return_index=True
    )
    nodes = nodes[np.argsort(trees.classes[entry_idx[first_idx]], kind="stable")]
    parents = trees.parents()
    for leaf_slice in iter_row_slices(
        len(nodes), min(2 ** min(width, trees.depth), n_rows) * width
    ):
        leaf_idx, classes, shares = trees.contents(nodes[leaf_slice])
        in_block = (block.start <= classes) & (classes < block.stop)
        unique_classes, class_idx = np.unique(classes[in_block], return_inverse=True)
        probabilities = np.zeros((len(unique_classes), len(nodes[leaf_slice])))
        probabilities[class_idx, leaf_idx[in_block]] = shares[in_block]
        yield trees.paths(
            nodes[leaf_slice], parents, width
        ), unique_classes, probabilities


def _credit(
    leaves: Leaves, shares: np.ndarray, rows: np.ndarray, levels: list[tuple]
) -> np.ndarray:
    """Sum the leaves' Shapley contributions by class, row and feature.

    ``levels`` holds each feature's unique values and inverse indices.
    """
    is_split_feature = np.isfinite(leaves.low) | np.isfinite(leaves.high)
    if 2 ** int(is_split_feature.sum(axis=1).max()) > len(rows):
        satisfied = (leaves.low[:, None] < rows) & (rows <= leaves.high[:, None])
        return np.tensordot(
            shares, _product_game_shapley_values(satisfied, leaves.share), axes=1
        )

    # Each split feature on a leaf's path has one bit in the leaf's bitmask, set if the row is within its bounds.
    feature_bits = np.where(
        is_split_feature, 1 << np.maximum(np.cumsum(is_split_feature, axis=1) - 1, 0), 0
    )
    bitmasks = np.arange(max(2 * feature_bits.max(), 1))
    lookup_table = _product_game_shapley_values(
        (bitmasks[:, None] & feature_bits[:, None]) == feature_bits[:, None],
        leaves.share,
    ).reshape(-1, rows.shape[1])
    feature_masks = [
        ((low < values[:, None]) & (values[:, None] <= high))
        * bits.astype(np.min_scalar_type(len(bitmasks)))
        for (values, _), low, high, bits in zip(
            levels, leaves.low.T, leaves.high.T, feature_bits.T
        )
    ]
    leaf_offsets = np.arange(len(feature_bits)) * len(bitmasks)
    phi = np.empty((len(shares), *rows.shape))
    for row_slice in iter_row_slices(len(rows), leaves.share.size):
        row_masks = sum(
            mask.take(inverse[row_slice], axis=0)
            for mask, (_, inverse) in zip(feature_masks, levels)
        )
        contributions = lookup_table.take((row_masks + leaf_offsets).T, axis=0)
        phi[:, row_slice] = (
            shares @ contributions.reshape(len(feature_bits), -1)
        ).reshape(len(shares), *contributions.shape[1:])
    return phi


def _product_game_shapley_values(
    satisfied: np.ndarray, share: np.ndarray
) -> np.ndarray:
    """Return the Shapley values of a product whose factors are ``satisfied`` if present and ``share`` if absent.

    A feature's value is the change in its factor times the integral, over t from 0 to 1, of the product of all other
    factors linearly interpolated by t. The integrand is a polynomial, so Gauss-Legendre quadrature is exact with few nodes.
    """
    nodes, weights = np.polynomial.legendre.leggauss((share.shape[1] + 1) // 2)
    t, weights = (nodes + 1) / 2, weights / 2
    unsatisfied_factors = (1 - t) * share[:, :, None]
    satisfied_factors = unsatisfied_factors + t
    log_product = (
        satisfied.astype(float) @ np.log(satisfied_factors / unsatisfied_factors)
        + np.log(unsatisfied_factors).sum(axis=1)[:, None]
    )
    weighted_product = weights * np.exp(log_product)
    satisfied_phi = weighted_product @ (
        (1 - share[:, :, None]) / satisfied_factors
    ).transpose(0, 2, 1)
    return np.where(
        satisfied, satisfied_phi, -(weighted_product @ (1 / (1 - t)))[:, :, None]
    )
