"""Exact nearest neighbours without comparing all pairs.

Space is partitioned into blocks of similar size. A point's neighbours within its own block bound the distance
to its true neighbours, so it is routed only to the few other blocks within that radius. These return
their candidate neighbours, which form the block's halo. A block and its halo are then enough to run all of
the block's neighbour queries locally. The points must be distinct; duplicates are represented by weight.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from cohortwise.functions.arrays import column, columns_to_matrix, matrix_to_columns
from cohortwise.functions.spatial import (
    N_PIVOTS,
    PivotBoxes,
    distances,
    sample_farthest_points,
    find_nearest_neighbours,
)
from cohortwise.functions.sql import random_key
from cohortwise.operators.directory import Directory, Layout
from cohortwise.runtime import checkpoint, get_parallelism, stage

# Lower and upper bounds on the target number of points per block.
MIN_BLOCK_POINTS = 1_000
BLOCK_POINTS = 40_000

# Above this many dimensions, pivot distances prune enough blocks to justify the scan that computes them.
BOXED_DIMENSIONS = 8
_PIVOT_CANDIDATES = 4096


@dataclass(frozen=True)
class Blocks:
    """Materialised points with a ``block`` column, the ``layout`` mapping rows to blocks, and their bounding boxes."""

    points: DataFrame
    dims: Sequence[str]
    layout: Layout
    directory: Directory
    tasks: int

    @property
    def coordinates(self) -> str:
        """The DDL schema fragment for the coordinate columns."""
        return ", ".join(f"{dim} double" for dim in self.dims)

    def holding(self, points: DataFrame) -> "Blocks":
        """Materialise ``points`` and return a copy of the blocks that uses them."""
        return replace(self, points=stage(points))

    def narrowed(self, points: DataFrame) -> "Blocks":
        """Return a copy of the blocks that uses a view of their points, without materialising it."""
        return replace(self, points=points)

    def each(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply a function to each block."""
        return self._grouped(self.points).applyInArrow(func, schema)

    def meet(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the points with ``other_df`` by block and apply a function to each pair of groups."""
        return (
            self._grouped(self.points)
            .cogroup(self._grouped(other_df))
            .applyInArrow(func, schema)
        )

    def _grouped(self, df: DataFrame):
        return (
            df.toDF(*df.columns).repartitionById(self.tasks, "block").groupBy("block")
        )


def partition_into_blocks(
    points: DataFrame, dims: Sequence[str], neighbours: int, size: int | None = None
) -> Blocks:
    """Partition materialised, distinct points into blocks of a given ``size``, or large relative to ``neighbours``."""
    n_points = points.count()
    parallelism = get_parallelism(points.sparkSession)
    size = max(
        size or max(min(n_points / parallelism, BLOCK_POINTS), MIN_BLOCK_POINTS),
        8 * neighbours,
    )
    layout = Layout.of(points, dims, n_points, size)
    assigned_df = checkpoint(layout.place(points))
    n_tasks = max(
        min(parallelism, layout.starts[-1]), math.ceil(2 * n_points / BLOCK_POINTS)
    )
    return Blocks(
        assigned_df,
        dims,
        layout,
        layout.directory(assigned_df.select("block", *dims)),
        n_tasks,
    )


def with_local_knn_radius(blocks: Blocks, neighbours: int) -> Blocks:
    """Materialise each point's block-local k-NN radius as ``reach``, so that later steps need not recompute it."""
    dims = blocks.dims
    projected = blocks.narrowed(blocks.points.select("block", "weight", *blocks.dims))

    def add_radius(table: pa.Table) -> pa.Table:
        return table.append_column(
            "reach", [_compute_local_knn_radius(table, dims, neighbours)]
        )

    return blocks.holding(
        projected.each(
            add_radius, f"block int, weight bigint, {blocks.coordinates}, reach double"
        )
    )


def _compute_local_knn_radius(
    table: pa.Table, dims: Sequence[str], neighbours: int
) -> np.ndarray:
    if "reach" in table.column_names:
        return column(table, "reach")
    points = columns_to_matrix(table, dims)
    return kth_neighbour_distances(
        points, points, column(table, "weight"), [neighbours]
    )[0]


def route_to_nearby_blocks(blocks: Blocks, neighbours: int) -> DataFrame:
    """Route each point, with its ``home`` block and local k-NN radius ``reach``, to other blocks within that radius."""
    dims, (pivots, directory) = blocks.dims, _build_pivot_index(blocks)

    def route_points(table: pa.Table) -> pa.Table:
        points = columns_to_matrix(table, dims)
        radius = _compute_local_knn_radius(table, dims, neighbours)
        source = table["block"][0]
        routes = directory.within(
            np.column_stack(
                [points, *(distances(points.T, pivot) for pivot in pivots)]
            ),
            radius,
        )
        rows, targets = routes[:, routes[1] != source.as_py()]
        routing_columns = {
            "block": targets.astype(np.int32),
            "home": pa.repeat(source, len(targets)),
            "reach": radius[rows],
        }
        return pa.table(routing_columns | matrix_to_columns(dims, points[rows]))

    return blocks.each(
        route_points, f"block int, home int, reach double, {blocks.coordinates}"
    )


def _build_pivot_index(blocks: Blocks) -> tuple[Sequence[np.ndarray], Directory]:
    """Select pivots, if needed, and return them with a directory that indexes the distances to them."""
    dims = blocks.dims
    pivot_columns = [f"ring{i}" for i in range(N_PIVOTS)]
    if len(dims) <= BOXED_DIMENSIONS or blocks.layout.starts[-1] == 1:
        return [], blocks.directory
    sample_df = (
        blocks.points.select(*dims)
        .orderBy(expr(random_key(0, *dims)))
        .limit(_PIVOT_CANDIDATES)
    )
    pivots = sample_farthest_points(
        columns_to_matrix(sample_df.toArrow(), dims), N_PIVOTS
    )

    @arrow_udf(", ".join(f"{name} double" for name in pivot_columns))
    def compute_pivot_distances(*coordinates: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [distances(map(np.asarray, coordinates), pivot) for pivot in pivots],
            pivot_columns,
        )

    distances_df = blocks.points.withColumn(
        "_rings", compute_pivot_distances(*dims)
    ).select("block", *dims, "_rings.*")
    return pivots, blocks.layout.directory(distances_df, PivotBoxes)


def find_halo_points(blocks: Blocks, neighbours: int) -> DataFrame:
    """Route to each block all points from other blocks that are among its own points' nearest ``neighbours``."""
    dims = blocks.dims

    def search_block(table: pa.Table, query_table: pa.Table) -> pa.Table:
        return select_halo_candidates(
            table.select(["weight", *dims]), query_table, dims, neighbours
        )

    return blocks.meet(
        route_to_nearby_blocks(blocks, neighbours),
        search_block,
        f"block int, weight bigint, {blocks.coordinates}",
    )


def select_halo_candidates(
    table: pa.Table, query_table: pa.Table, dims: Sequence[str], neighbours: int
) -> pa.Table:
    """Return each query's nearest ``neighbours`` within its ``reach``, keyed and deduplicated per ``home`` block."""
    points = columns_to_matrix(table, dims)
    radius = column(query_table, "reach")
    sources = column(query_table, "home").astype(np.int64)
    candidate_keys = [np.empty(0, dtype=np.int64)]
    for rows, indices, knn_distances in find_nearest_neighbours(
        columns_to_matrix(query_table, dims), points, neighbours, radius
    ):
        candidate_keys.append(
            np.unique(
                (sources[rows, None] * len(points) + indices)[
                    knn_distances < radius[rows, None]
                ]
            )
        )
    targets, point_indices = np.divmod(
        np.unique(np.concatenate(candidate_keys)), len(points)
    )
    return table.take(point_indices).add_column(0, "block", [targets.astype(np.int32)])


def kth_neighbour_distances(
    queries: np.ndarray, points: np.ndarray, weight: np.ndarray, ranks: Sequence[int]
) -> np.ndarray:
    """Return, per rank, each query's distance to its rank-th nearest other customer; infinite if there is none.

    The queries must be among the points.
    """
    result = np.full((len(ranks), len(queries)), np.inf)
    for rows, indices, knn_distances in find_nearest_neighbours(
        queries, points, max(ranks) + 1
    ):
        neighbour_counts = np.cumsum(weight[indices], axis=1) - 1
        for i, rank in enumerate(ranks):
            result[i, rows] = np.where(
                neighbour_counts >= rank, knn_distances, np.inf
            ).min(axis=1)
    return result


def block_core_distances(
    table: pa.Table,
    halo: pa.Table,
    dims: Sequence[str],
    ranks: Sequence[int],
    rows: np.ndarray | slice = slice(None),
) -> np.ndarray:
    """Return the exact core distances of a block's points, or of the selected ``rows``, given its halo."""
    block_points = columns_to_matrix(table, dims)
    weight = np.concatenate([column(table, "weight"), column(halo, "weight")])
    return kth_neighbour_distances(
        block_points[rows],
        np.vstack([block_points, columns_to_matrix(halo, dims)]),
        weight,
        ranks,
    )


def core_distances(
    points: DataFrame, dims: Sequence[str], ranks: Sequence[int]
) -> DataFrame:
    """Compute ``core_<rank>`` for each distinct point: the distance to its rank-th nearest other customer.

    Duplicates count separately, at distance 0. The result is null if the table has too few customers.
    """
    core_columns = [f"core_{rank}" for rank in ranks]

    def compute_core_distances(table: pa.Table, halo: pa.Table) -> pa.Table:
        result = table.select(dims)
        for name, values in zip(
            core_columns, block_core_distances(table, halo, dims, ranks)
        ):
            result = result.append_column(name, pa.array(values, mask=np.isinf(values)))
        return result

    blocks = partition_into_blocks(points, dims, max(ranks))
    schema = ", ".join(
        [blocks.coordinates, *(f"{name} double" for name in core_columns)]
    )
    return blocks.meet(
        find_halo_points(blocks, max(ranks)), compute_core_distances, schema
    )
