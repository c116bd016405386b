"""Two-level spatial partitioning and indexing, which keeps block size stable as the number of blocks grows.

Space is partitioned into regions, and each region into blocks. Region metadata is sent to every task. Each region's
block metadata is broadcast as a separate page, which a task loads only if it has points in or near that region.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, xxhash64

from cohortwise.functions.arrays import column, groups, columns_to_matrix
from cohortwise.functions.spatial import Boxes, find_boxes_in_radius, choose_split
from cohortwise.functions.sql import to_sql_literal, random_fraction
from cohortwise.runtime import collect_bounded, stage

# Approximate maximum number of blocks per region.
MAX_BLOCKS = 1 << 15

# Points sampled per block or region to choose split boundaries, as in a range partitioner.
_PROBES_PER_LEAF = 96
_MAX_PROBES = 1 << 23


class Cuts(NamedTuple):
    """A k-d tree stored as arrays indexed by node. A leaf has an infinite ``value`` and a unique ID in ``number``."""

    axis: np.ndarray
    value: np.ndarray
    lower_child: np.ndarray
    number: np.ndarray

    @classmethod
    def through(cls, sample: np.ndarray, capacity: float) -> "Cuts":
        """Build a tree whose leaves each hold between one and roughly ``capacity`` sample points."""
        nodes, splits = [sample], []
        for node_points in nodes:
            split = (
                choose_split(node_points, math.ceil(capacity / 4))
                if len(node_points) > capacity
                else None
            )
            splits.append((*split, len(nodes)) if split else (0, np.inf, len(splits)))
            if split:
                is_upper = node_points[:, split[0]] > split[1]
                nodes += [node_points[~is_upper], node_points[is_upper]]
        axis, value, lower_child = map(np.array, zip(*splits))

        # Give the largest leaves the lowest IDs so their tasks are scheduled first.
        leaf_sizes = np.where(np.isinf(value), list(map(len, nodes)), -1)
        return cls(
            axis,
            value,
            lower_child,
            np.argsort(np.argsort(-leaf_sizes, kind="stable")).astype(np.int32),
        )

    @property
    def n_leaves(self) -> int:
        """The number of leaves."""
        return (len(self.axis) + 1) // 2

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf ID of each point."""
        node = np.zeros(len(points), dtype=np.int64)
        rows = np.arange(len(points))
        while np.isfinite(self.value[node]).any():
            node = self.lower_child[node] + (
                points[rows, self.axis[node]] > self.value[node]
            )
        return self.number[node]


@dataclass(frozen=True)
class Layout:
    """A spatial partitioner: a ``top`` tree of regions, and a broadcast tree of blocks per region in ``pages``.

    ``starts`` holds the regions' block ID offsets. With a single region there are no pages, and ``top`` maps points
    directly to blocks.
    """

    dims: Sequence[str]
    top: Cuts
    pages: Sequence[Broadcast]
    starts: Sequence[int]

    @classmethod
    def of(
        cls, points: DataFrame, dims: Sequence[str], total: int, size: float
    ) -> "Layout":
        """Build a layout that partitions ``total`` materialised distinct points into blocks of about ``size``.

        Each region's tree is built in a single task.
        """

        def sample_points(leaf_size: float) -> DataFrame:
            return points.filter(
                f"{random_fraction(0, *dims)} < {to_sql_literal(_PROBES_PER_LEAF / leaf_size)}"
            ).select(*dims)

        def build_region_tree(table: pa.Table) -> pa.Table:
            tree = Cuts.through(
                columns_to_matrix(table, dims), min(_PROBES_PER_LEAF, size)
            )
            node_keys = {
                "region": pa.repeat(table["block"][0], len(tree.axis)),
                "node": np.arange(len(tree.axis)),
            }
            return pa.table(node_keys | tree._asdict())

        top_size = size if total <= size * MAX_BLOCKS else size * MAX_BLOCKS
        top_sample = columns_to_matrix(
            collect_bounded(sample_points(top_size), "probes", _MAX_PROBES), dims
        )
        top = Cuts.through(top_sample, min(_PROBES_PER_LEAF, top_size))
        top_layout = cls(dims, top, [], [0, top.n_leaves])
        if top_size == size:
            return top_layout

        schema = "region int, node bigint, axis bigint, value double, lower_child bigint, number int"
        nodes = stage(
            top_layout.place(sample_points(size))
            .groupBy("block")
            .applyInArrow(build_region_tree, schema)
        )
        pages, starts = [], [0]
        for region in range(top.n_leaves):
            region_nodes = nodes.filter(f"region = {region}").toArrow().sort_by("node")
            tree = Cuts(*(column(region_nodes, name) for name in Cuts._fields))
            pages.append(points.sparkSession.sparkContext.broadcast(tuple(tree)))
            starts.append(starts[-1] + tree.n_leaves)
        return cls(dims, top, pages, starts)

    def place(self, df: DataFrame) -> DataFrame:
        """Add a ``block`` ID column. With multiple regions, repartition by region first so tasks load few pages."""

        @arrow_udf("int")
        def assign_top_leaf(*coordinates: pa.Array) -> pa.Array:
            return pa.array(self.top.leaf_of(np.column_stack(coordinates)))

        @arrow_udf("int")
        def assign_block(region: pa.Array, *coordinates: pa.Array) -> pa.Array:
            points = np.column_stack(coordinates)
            blocks = np.empty(len(region), np.int32)
            for page, indices in groups(region.to_numpy()):
                blocks[indices] = self.starts[page] + Cuts(
                    *self.pages[page].value
                ).leaf_of(points[indices])
            return pa.array(blocks)

        assigned = df.withColumn("block", assign_top_leaf(*self.dims))
        if not self.pages:
            return assigned
        repartitioned = assigned.repartitionByRange("block", xxhash64(*self.dims))
        return repartitioned.withColumn("block", assign_block("block", *self.dims))

    def directory(self, df: DataFrame, kind: type[Boxes] = Boxes) -> "Directory":
        """Index each ``block`` by the min and max of all other columns, using ``kind`` as the bounding box type."""
        names = df.drop("block").columns
        extents = df.groupBy("block").agg(
            *(agg_func(name) for agg_func in (F.min, F.max) for name in names)
        )
        extents = stage(extents.orderBy("block")) if self.pages else extents
        pages = []
        region_bounds = []
        for start, stop in pairwise(self.starts):
            block_extents = (
                extents.filter(f"block >= {start} AND block < {stop}")
                .toArrow()
                .sort_by("block")
            )
            low, high = np.hsplit(
                columns_to_matrix(block_extents, block_extents.column_names[1:]), 2
            )
            pages.append(df.sparkSession.sparkContext.broadcast((low, high)))
            region_bounds.append(
                (low.min(axis=0, initial=np.inf), high.max(axis=0, initial=-np.inf))
            )
        return Directory(kind(*map(np.array, zip(*region_bounds))), pages, self.starts)


@dataclass(frozen=True)
class Directory:
    """A spatial index: bounding boxes for the ``regions``, and a broadcast page of block bounding boxes for each."""

    regions: Boxes
    pages: Sequence[Broadcast]
    starts: Sequence[int]

    def within(self, points: np.ndarray, reach: np.ndarray) -> np.ndarray:
        """Return a 2 x N array of (point index, block ID) pairs for blocks closer than the point's radius ``reach``."""
        pairs = [np.empty((2, 0), dtype=np.int64)]
        for page in np.flatnonzero(self.regions.gaps_to_hull(points) < reach.max()):
            pairs += [
                matches + [[0], [self.starts[page]]]
                for matches in find_boxes_in_radius(points, reach, self._boxes(page))
            ]
        return np.hstack(pairs)

    def others(self, block: int, points: np.ndarray, reach: float) -> Boxes:
        """Return bounding boxes that cover every block except ``block``.

        Regions within ``reach`` of the block's ``points`` contribute one box per block; other regions one box each.
        """
        is_near = self.regions.gaps_to_hull(points) <= reach
        parts = [self.regions.take(~is_near)]
        for page in np.flatnonzero(is_near):
            parts.append(
                self._boxes(page).take(
                    np.arange(*self.starts[page : page + 2]) != block
                )
            )
        return self.regions._make(map(np.vstack, zip(*parts)))

    def _boxes(self, page: int) -> Boxes:
        return self.regions._make(self.pages[page].value)
