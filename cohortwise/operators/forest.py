"""A class-balanced random forest that predicts clusters, trained level by level on pre-aggregated rows.

MLlib's forest stores a bootstrap count per row and tree, many times the size of the data, and
cannot balance classes within each bootstrap sample. Here rows are first binned and aggregated into
counts, giving a table that barely grows with the input, and one Poisson draw per count bootstraps all
the rows it represents. At each level, tasks emit sparse histograms per tree, which are shuffled by
tree and merged to choose the splits.

Tree depth and bin count increase with the number of clusters. Trees are trained and applied in groups
of bounded size, so no process holds more than one group in memory, regardless of the cluster count.

A full-depth forest uses this approach only for large nodes. The bootstrap rows of each small node
are then shuffled to a single task, which builds the remaining subtree with exact splits.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cohortwise.functions.arrays import (
    CHUNK_ROWS,
    aggregate_histogram,
    chunks,
    column,
    columns_to_matrix,
    iter_row_slices,
    argmin_by_group,
)
from cohortwise.functions.trees import TreeEnsemble
from cohortwise.operators.growth import Binning, TreeGroupBuilder
from cohortwise.operators.points import count_duplicates
from cohortwise.runtime import (
    TooLargeError,
    checkpoint,
    collect_bounded,
    run_concurrently,
    choose_partition_count,
    trigger_context_cleanup,
)

MIN_BINS = 32
MIN_DEPTH = 7

# Target number of leaf class probabilities per tree group, which determines how many trees a group has.
GROUP_VALUES = 2_000_000

# Maximum number of leaf class probabilities per tree, since a tree cannot span groups.
TREE_VALUES = 20_000_000

# Prediction batch size, in rows, for forests with multiple tree groups.
VOTING_ROWS = 50_000


@dataclass(frozen=True)
class IdentityBinning:
    """A no-op :class:`Binning` for trees that split directly on the raw ``columns``."""

    columns: list[str]

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Return the vectors unchanged."""
        return vectors


@dataclass(frozen=True)
class Forest:
    """A fitted random forest. Each broadcast in ``groups`` holds the fields of a :class:`TreeEnsemble`.

    ``base_values`` holds each cluster's mean probability at the roots. ``importances`` holds each feature's fraction
    of a tree's Gini impurity decrease, averaged over the trees with at least one split.
    """

    binning: Binning | IdentityBinning
    clusters: np.ndarray
    groups: list[Broadcast]
    n_trees: int
    base_values: np.ndarray
    importances: np.ndarray

    def each_group(self) -> Iterator[TreeEnsemble]:
        """Yield each tree group.

        A broadcast caches its value once read, so multiple groups are loaded from their files one at a time instead.
        """
        for group in self.groups:
            load_from_disk = len(self.groups) > 1 and group._path is not None
            yield TreeEnsemble(
                *(group.load_from_path(group._path) if load_from_disk else group.value)
            )

    def votes(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nonzero predicted probabilities as (row indices, cluster indices, probabilities)."""
        cells = np.empty(0, np.int64)
        sums = np.empty(0)
        n_clusters = len(self.clusters)
        for trees in self.each_group():
            for tree_slice in iter_row_slices(len(trees.roots), len(rows)):
                indices, classes, probabilities = trees.contents(
                    trees.reached(rows, trees.roots[tree_slice]).ravel()
                )
                cells = np.append(cells, indices % len(rows) * n_clusters + classes)
                sums = np.append(sums, probabilities)
                cells, sums = aggregate_histogram(cells, sums, len(rows) * n_clusters)
        return *np.divmod(cells, n_clusters), sums / self.n_trees

    def with_prediction(self, vectors: DataFrame) -> DataFrame:
        """Add ``predicted_cluster``, the most probable cluster, breaking ties by lowest cluster ID.

        Multiple tree groups are reloaded on every prediction call, so batches are combined to amortise that cost.
        """
        chunk_rows = VOTING_ROWS if len(self.groups) > 1 else 1

        @arrow_udf("int")
        def predict(inputs: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            names = self.binning.columns
            batches = (
                pa.record_batch(list(arrays) if len(names) > 1 else [arrays], names)
                for arrays in inputs
            )
            for table in chunks(batches, chunk_rows):
                distinct, inverse = np.unique(
                    columns_to_matrix(table, names), axis=0, return_inverse=True
                )
                row_idx, cluster_idx, probabilities = self.votes(distinct)
                yield pa.array(
                    self.clusters[
                        cluster_idx[argmin_by_group(row_idx, -probabilities)]
                    ][inverse],
                    pa.int32(),
                )

        predicted = self.binning.apply(vectors).withColumn(
            "predicted_cluster", predict(*self.binning.columns)
        )
        return predicted.drop(
            *(name for name in self.binning.columns if name not in vectors.columns)
        )


def fit_forest(
    training: DataFrame,
    dims: Sequence[str],
    trees: int = 300,
    depth: float | None = None,
    seed: int = 42,
) -> Forest:
    """Fit a random forest on all rows to predict ``cluster`` from the feature vectors.

    The default maximum depth is 1.5 times that of a balanced tree with one leaf per cluster, and at least
    ``MIN_DEPTH``. The bin count is large enough for two features to separate all clusters. With an infinite
    ``depth``, trees grow until no split reduces impurity, so their size scales with the input.
    """
    spark = training.sparkSession
    cluster_counts = count_duplicates(training, ["cluster"])
    sizes, binning = run_concurrently(
        spark,
        lambda: collect_bounded(cluster_counts, "clusters", TREE_VALUES),
        lambda: _fit_binning(training, dims, MIN_BINS),
    )
    if not sizes:
        raise ValueError("There are no clustered customers to train on")
    clusters = np.sort(column(sizes, "cluster")).astype(np.int32)
    n_rows = int(column(sizes, "weight").sum())
    depth = depth or max(MIN_DEPTH, math.ceil(1.5 * math.log2(len(clusters))))
    if (
        values_per_tree := min(n_rows, 2**depth * len(clusters))
    ) > TREE_VALUES and depth == math.inf:
        raise TooLargeError(
            f"A full-depth tree takes at most {TREE_VALUES:,} customers; train it on a sample"
        )
    if (bins := math.ceil(4 * len(clusters) ** (1 / min(len(dims), 2)))) > MIN_BINS:
        binning = _fit_binning(training, dims, bins)
    model_binning = IdentityBinning(list(dims)) if depth == math.inf else binning
    keys = list(dict.fromkeys([*binning.columns, *model_binning.columns, "cluster"]))
    n_partitions = choose_partition_count(
        spark,
        min(n_rows, binning.size ** len(dims)) if model_binning is binning else n_rows,
        CHUNK_ROWS,
    )
    weighted_rows = count_duplicates(binning.apply(training), keys)
    weighted_rows = checkpoint(
        weighted_rows.repartition(n_partitions, *keys).sortWithinPartitions(*keys)
    )

    groups = []
    impurity_decreases = []
    base_values = np.zeros(len(clusters))
    n_trees = 0
    while remaining := trees - len(impurity_decreases):
        group_size = min(remaining, max(GROUP_VALUES // values_per_tree, 1))
        builder = TreeGroupBuilder(binning, clusters, group_size, (seed, len(groups)))
        ensemble = (
            builder.to_depth(weighted_rows, depth)
            if model_binning is binning
            else builder.to_the_end(weighted_rows)
        )
        groups.append(spark.sparkContext.broadcast(tuple(ensemble)))
        if model_binning is not binning:
            # Each full-depth tree shuffles its entire bootstrap sample, so shuffle files would otherwise accumulate.
            trigger_context_cleanup(spark)
        impurity_decreases.extend(builder.decrease)
        has_class = builder.class_counts[ensemble.roots] > 0
        base_values += (has_class / has_class.sum(axis=1, keepdims=True)).sum(axis=0)
        n_trees = n_trees + len(ensemble.roots)
        values_per_tree = max(len(ensemble.shares) // group_size, len(clusters))
    importances = [
        decrease / decrease.sum() for decrease in impurity_decreases if decrease.any()
    ] or [np.zeros(len(dims))]
    return Forest(
        model_binning,
        clusters,
        groups,
        max(n_trees, 1),
        base_values / max(n_trees, 1),
        np.mean(importances, axis=0),
    )


def _fit_binning(training: DataFrame, dims: Sequence[str], bins: int) -> Binning:
    """Fit quantile bins that are finer in the tails, where small clusters tend to lie."""
    probabilities = ((1 - np.cos(np.linspace(0, np.pi, bins + 1)[1:-1])) / 2).tolist()
    return Binning(
        dims,
        [
            sorted(set(values))
            for values in training.approxQuantile(dims, probabilities, 0.016 / bins)
        ],
    )
