"""A fixed-size summary of any number of points, built in a single merge-and-reduce pass.

Every point is assigned to exactly one cell, which stores its points' exact weight, mean and spread.
There is no sampling, so sizes, means and sums of squares computed from the cells are exact, and
an isolated outlier ends up in its own cell.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cohortwise.functions.arrays import (
    chunks,
    column,
    groups,
    columns_to_matrix,
    matrix_to_columns,
)
from cohortwise.runtime import get_parallelism, partition_count

# One task merges the cells of at most this many partitions and this many clusters.
FAN_IN = 64
_CLUSTERS_PER_TASK = 16


class Cells(NamedTuple):
    """Weighted points. ``spread`` is the mean squared distance of a cell's original points from its ``mean``."""

    cluster: np.ndarray
    weight: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    @classmethod
    def of(
        cls, points: np.ndarray, weight: np.ndarray, cluster: np.ndarray | None = None
    ) -> "Cells":
        """Create one cell per point, skipping points with zero weight."""
        cluster = (
            np.zeros(len(points), dtype=np.int64)
            if cluster is None
            else cluster.astype(np.int64)
        )
        cells = cls(cluster, weight.astype(float), points, np.zeros(len(points)))
        return cells if weight.all() else cells.take(weight > 0)

    @classmethod
    def read(cls, table: pa.Table, dims: Sequence[str]) -> "Cells":
        """Read cells from the rows of a summary table."""
        return cls(
            column(table, "cluster"),
            column(table, "weight"),
            columns_to_matrix(table, dims),
            column(table, "spread"),
        )

    def take(self, rows: np.ndarray | slice) -> "Cells":
        """Return the cells selected by ``rows``."""
        return Cells(*(array[rows] for array in self))

    def joined(self, other: "Cells") -> "Cells":
        """Return these cells concatenated with ``other``."""
        return Cells(*(np.concatenate(arrays) for arrays in zip(self, other)))


# Converts a chunk of rows into one or more named labellings, so that a single pass can summarise all of them.
Labeller = Callable[[pa.Table], Iterable[tuple[str, Cells]]]


def collect_cluster_summaries(
    points: DataFrame, dims: Sequence[str], labeller: Labeller, limit: int
) -> dict[str, Cells]:
    """Collect the result of :func:`build_summary_table` by labelling. The caller must bound the number of clusters."""
    table = build_summary_table(points, dims, labeller, limit).toArrow()
    cells = Cells.read(table, dims)
    return {name: cells.take(rows) for name, rows in groups(column(table, "labelling"))}


def build_summary_table(
    points: DataFrame, dims: Sequence[str], labeller: Labeller, limit: int
) -> DataFrame:
    """Reduce materialised points to at most ``limit`` cells per labelling and cluster, with one row per cell."""
    schema = ", ".join(
        [
            "labelling string, shard int, cluster bigint, weight double, spread double",
            *(f"{dim} double" for dim in dims),
        ]
    )

    def to_arrow_table(name: str, shard: int, cells: Cells) -> pa.Table:
        n_cells = len(cells.weight)
        keys = {
            "labelling": pa.repeat(name, n_cells),
            "shard": np.full(n_cells, shard // FAN_IN, dtype=np.int32),
        }
        stats = {
            "cluster": cells.cluster,
            "weight": cells.weight,
            "spread": cells.spread,
        }
        return pa.table(keys | stats | matrix_to_columns(dims, cells.mean))

    def reduce_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries: dict[str, Cells] = {}
        for table in chunks(batches):
            for name, cells in labeller(table):
                summaries[name] = reduce_cells(
                    summaries[name].joined(cells) if name in summaries else cells, limit
                )
        for name, cells in summaries.items():
            yield from to_arrow_table(
                name, TaskContext.get().partitionId(), cells
            ).to_batches()

    def merge_summaries(key: tuple, table: pa.Table) -> pa.Table:
        return to_arrow_table(
            key[0].as_py(), key[1].as_py(), reduce_cells(Cells.read(table, dims), limit)
        )

    summary = points.mapInArrow(reduce_partition, schema)
    n_shards = partition_count(points)
    while n_shards > 1:
        n_shards = math.ceil(n_shards / FAN_IN)
        keys = ["labelling", "shard", "batch"]
        batched = summary.selectExpr("*", f"cluster DIV {_CLUSTERS_PER_TASK} AS batch")
        n_partitions = max(n_shards, get_parallelism(points.sparkSession))
        summary = (
            batched.repartition(n_partitions, *keys)
            .groupBy(*keys)
            .applyInArrow(merge_summaries, schema)
        )
    return summary


def reduce_cells(cells: Cells, limit: int) -> Cells:
    """Merge cells into at most ``limit`` per cluster. With a limit of 1, the result is sorted by ascending cluster.

    Each cluster starts as a single box. Each iteration splits the half of its boxes with the largest
    sum of squares at their mean, along their highest-variance axis.
    """
    clusters, box_ids = np.unique(cells.cluster, return_inverse=True)
    box_clusters = np.arange(len(clusters))
    coordinates = np.ascontiguousarray(cells.mean.T)
    cell_indices = np.arange(len(box_ids))
    while True:
        weight, mean, sum_squares = _box_moments(
            coordinates, cells.weight, box_ids, len(box_clusters)
        )
        axis = sum_squares.argmax(axis=0)
        thresholds = np.where(
            _select_boxes_to_split(sum_squares.sum(axis=0), box_clusters, limit),
            mean[axis, np.arange(len(box_clusters))],
            np.inf,
        )
        is_above = coordinates[axis[box_ids], cell_indices] > thresholds[box_ids]
        n_above = np.bincount(box_ids[is_above], minlength=len(box_clusters))
        should_split = (n_above > 0) & (n_above < np.bincount(box_ids))
        if not should_split.any():
            within_cell_sum_squares = np.bincount(
                box_ids, cells.weight * cells.spread, len(box_clusters)
            )
            return Cells(
                clusters[box_clusters],
                weight,
                mean.T,
                (sum_squares.sum(axis=0) + within_cell_sum_squares) / weight,
            )
        box_ids = np.where(
            is_above & should_split[box_ids],
            (len(box_clusters) + np.cumsum(should_split) - 1)[box_ids],
            box_ids,
        )
        box_clusters = np.concatenate([box_clusters, box_clusters[should_split]])


def _box_moments(
    coordinates: np.ndarray, weights: np.ndarray, box_ids: np.ndarray, count: int
) -> tuple[np.ndarray, ...]:
    """Return each box's total weight and its per-axis mean and sum of squares.

    Offsets are relative to one of the box's own points, so identical points give an exact mean and zero sum of squares.
    """
    reference_indices = np.empty(count, dtype=np.int64)
    reference_indices[box_ids] = np.arange(len(box_ids))
    weight = np.bincount(box_ids, weights, count)
    mean = coordinates[:, reference_indices]
    sum_squares = np.empty((len(coordinates), count))
    for axis, values in enumerate(coordinates):
        offsets = values - mean[axis][box_ids]
        weighted_offsets = weights * offsets
        mean_offset = np.bincount(box_ids, weighted_offsets, count) / weight
        sum_squares[axis] = np.maximum(
            np.bincount(box_ids, weighted_offsets * offsets, count)
            - weight * mean_offset**2,
            0.0,
        )
        mean[axis] += mean_offset
    return weight, mean, sum_squares


def _select_boxes_to_split(
    sum_squares: np.ndarray, box_clusters: np.ndarray, limit: int
) -> np.ndarray:
    """Return a mask of the top half of each cluster's boxes by sum of squares, capped so splits stay within ``limit``."""
    order = np.lexsort((-sum_squares, box_clusters))
    box_counts = np.bincount(box_clusters)
    rank = np.empty(len(box_clusters), dtype=np.int64)
    rank[order] = (
        np.arange(len(box_clusters))
        - (np.cumsum(box_counts) - box_counts)[box_clusters[order]]
    )
    return (
        rank < np.minimum((box_counts + 1) // 2, limit - box_counts)[box_clusters]
    ) & (sum_squares > 0)
