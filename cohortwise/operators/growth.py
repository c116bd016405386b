"""Growing a group of class-balanced trees: level by level over a counted table, and small subtrees within tasks."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from cohortwise.functions.arrays import (
    aggregate_histogram,
    chunks,
    column,
    columns_to_matrix,
    iter_row_slices,
)
from cohortwise.functions.trees import NO_SPLIT, TreeEnsemble, find_best_splits
from cohortwise.runtime import get_parallelism, partition_count

# A node with at most this many bootstrap rows is finished by one task.
SUBTREE_ROWS = 200_000

_SPLIT_COLUMN_TYPES = dict(
    feature="bigint",
    cut="bigint",
    gain="double",
    side="bigint",
    label="bigint",
    count="double",
)
_SUBTREE_COLUMN_TYPES = dict(
    feature="bigint", cut="double", left="bigint", weight="double"
)
_SUBTREE_COLUMN_TYPES |= dict(
    leaf="bigint", label="bigint", held="double", decrease="double"
)


@dataclass(frozen=True)
class Binning:
    """Upper bounds that cut each feature into bins."""

    dims: Sequence[str]
    thresholds: list[list[float]]

    @property
    def columns(self) -> list[str]:
        """The names of the bin columns."""
        return [f"_bin_{dim}" for dim in self.dims]

    @property
    def size(self) -> int:
        """The most bins that any feature has."""
        return 1 + max(map(len, self.thresholds))

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Add the bin columns."""
        splits = [
            [-math.inf, *np.nextafter(bounds, np.inf).tolist(), math.inf]
            for bounds in self.thresholds
        ]
        return Bucketizer(
            splitsArray=splits, inputCols=list(self.dims), outputCols=self.columns
        ).transform(vectors)


class TreeGroupBuilder:
    """One group of trees while it grows. A node is open while it is a leaf with several classes."""

    def __init__(
        self, binning: Binning, clusters: np.ndarray, count: int, seed: tuple[int, ...]
    ) -> None:
        self._binning = binning
        self._clusters = clusters
        self._seed = seed
        self._tree_of = self._open = np.arange(count)
        self._trees = TreeEnsemble(
            self._open,
            0,
            np.zeros(count, int),
            np.full(count, NO_SPLIT, np.int32),
            np.arange(count),
        )
        self._weight = np.zeros(count)
        self._leaf = np.empty(0, int)
        self._class = np.empty(0, int)
        self._held = np.empty(0)
        self.class_counts: np.ndarray | None = None
        self.decrease = np.zeros((count, len(binning.dims)))

    def to_depth(self, counted: DataFrame, depth: int) -> TreeEnsemble:
        """Grow trees that cut bins, with one job per level over checkpointed bins, ``cluster`` and ``weight``."""
        while len(self._open) and self._trees.depth < depth:
            self._extend(*self._next_level().choose(counted))
        return self._finished()

    def to_the_end(self, counted: DataFrame) -> TreeEnsemble:
        """Grow trees of full depth that cut the features themselves, which ``counted`` must have too."""
        self._exhaust(lambda level: level.choose(counted), above=SUBTREE_ROWS)
        self._reopen(np.bincount(self._leaf) > 1)
        subtrees = self._next_level().finish(counted) if len(self._open) else None
        self._trees = self._with_thresholds()
        if subtrees:
            self._graft(subtrees)
        return self._finished()

    @classmethod
    def subtree(
        cls,
        rows: pa.Table,
        dims: Sequence[str],
        clusters: np.ndarray,
        totals: np.ndarray,
        seed: tuple[int, ...],
    ) -> dict:
        """Grow a tree on rows at hand. Its splits are exact, since every distinct value is a bin of its own."""
        levels, ranks = zip(
            *(np.unique(column(rows, dim), return_inverse=True) for dim in dims)
        )
        midpoints = [
            np.minimum(own[:-1] / 2 + own[1:] / 2, np.nextafter(own[1:], -np.inf))
            for own in levels
        ]
        growth = cls(Binning(dims, midpoints), clusters, 1, seed)
        growth.class_counts = totals[None]
        given = (
            np.column_stack(ranks),
            np.searchsorted(clusters, column(rows, "cluster")),
            column(rows, "drawn"),
        )
        at_hand = _BootstrapSample(*given)
        growth._exhaust(lambda level: level.choose_among(at_hand))
        trees = growth._with_thresholds()
        nodes = trees.feature, trees.cut, trees.left, growth._weight
        parts = *nodes, growth._leaf, growth._class, growth._held, growth.decrease[0]
        return dict(zip(_SUBTREE_COLUMN_TYPES, parts), depth=trees.depth)

    def _next_level(self, all_features: bool = False) -> "_Level":
        random = np.random.default_rng([*self._seed, 0, self._trees.depth + 1])
        width = len(self._binning.dims)
        tried = width if all_features else math.ceil(math.sqrt(width))
        options = random.random((len(self._open), width)).argsort(axis=1)[:, :tried]
        starts = np.searchsorted(
            self._tree_of[self._open], np.arange(len(self.decrease) + 1)
        )
        state = self._trees, self._open, starts, options, self.class_counts
        return _Level(self._binning, self._clusters, self._seed, *state)

    def _exhaust(
        self, choose: Callable[["_Level"], list[np.ndarray]], above: int = 0
    ) -> None:
        """Split the nodes ``above`` a number of rows. Once the drawn features split none, all features get a try."""
        is_stuck = False
        while len(self._open):
            before = len(self._weight)
            self._extend(*choose(self._next_level(all_features=is_stuck)), above)
            if is_stuck and len(self._weight) == before:
                return
            is_stuck = len(self._weight) == before

    def _extend(self, feature, cut, gain, side, label, count, above: int = 0) -> None:
        """Split the open nodes. ``side`` is twice a node's position among them, plus 1 on the right of its cut."""
        trees, splits = self._trees, cut != NO_SPLIT
        parents = self._open[splits]
        children = len(trees.left) + np.arange(2 * splits.sum())
        trees.feature[parents], trees.cut[parents], trees.left[parents] = (
            feature[splits],
            cut[splits],
            children[::2],
        )
        self._trees = trees._replace(
            depth=trees.depth + 1,
            feature=np.pad(trees.feature, (0, len(children))),
            cut=np.pad(trees.cut, (0, len(children)), constant_values=NO_SPLIT),
            left=np.append(trees.left, children),
        )
        np.add.at(self.decrease, (self._tree_of[self._open], feature), gain)
        self._tree_of = np.append(self._tree_of, np.repeat(self._tree_of[parents], 2))

        leaf = self._trees.left[self._open[side // 2]] + side % 2
        if self.class_counts is None:
            self.class_counts = np.zeros((len(self.decrease), len(self._clusters)))
            np.add.at(self.class_counts, (self._tree_of[leaf], label), count)
        held = count / self.class_counts[self._tree_of[leaf], label]
        self._weight = np.pad(self._weight, (0, len(children)))
        for nodes in (self._open[side // 2], leaf):
            self._weight[nodes] = np.bincount(nodes, held)[nodes]
        closed = ~np.isin(self._leaf, self._open)
        self._leaf, self._class, self._held = (
            np.append(old[closed], new)
            for old, new in (
                (self._leaf, leaf),
                (self._class, label),
                (self._held, held),
            )
        )
        self._reopen((np.bincount(leaf) > 1) & (np.bincount(leaf, count) > above))

    def _reopen(self, marked: np.ndarray) -> None:
        nodes = np.flatnonzero(marked)
        self._open = nodes[np.argsort(self._tree_of[nodes], kind="stable")]

    def _with_thresholds(self) -> TreeEnsemble:
        trees = self._trees
        cuts = np.full(len(self._weight), np.inf)
        for feature, bounds in enumerate(self._binning.thresholds):
            own = (trees.feature == feature) & (trees.cut != NO_SPLIT)
            cuts[own] = np.asarray(bounds)[trees.cut[own]]
        return trees._replace(cut=cuts)

    def _graft(self, subtrees: pa.Table) -> None:
        """Let each subtree's root replace its ``node``, and append its other nodes."""
        lists = {
            name: subtrees[name].combine_chunks() for name in _SUBTREE_COLUMN_TYPES
        }
        flat = {name: values.flatten().to_numpy() for name, values in lists.items()}
        starts = lists["left"].offsets.to_numpy()[:-1]
        stems = column(subtrees, "node")
        owner, leaf_owner = (
            lists[name].value_parent_indices().to_numpy() for name in ("left", "leaf")
        )
        place = len(self._weight) + np.arange(len(owner)) - owner - 1
        place[starts] = stems

        def extended(old: np.ndarray, new: np.ndarray) -> np.ndarray:
            values = np.pad(old, (0, len(place) - len(stems)))
            values[place] = new
            return values

        self._trees = self._trees._replace(
            depth=self._trees.depth + int(column(subtrees, "depth").max()),
            feature=extended(self._trees.feature, flat["feature"]),
            cut=extended(self._trees.cut, flat["cut"]),
            left=extended(self._trees.left, place[starts[owner] + flat["left"]]),
        )
        self._weight, stays = extended(self._weight, flat["weight"]), ~np.isin(
            self._leaf, stems
        )
        self._leaf = np.append(
            self._leaf[stays], place[starts[leaf_owner] + flat["leaf"]]
        )
        self._class = np.append(self._class[stays], flat["label"])
        self._held = np.append(self._held[stays], flat["held"])
        np.add.at(
            self.decrease,
            self._tree_of[stems],
            flat["decrease"].reshape(len(stems), -1),
        )

    def _finished(self) -> TreeEnsemble:
        """A bootstrap of very few rows can come out empty; such a tree has no opinion and is left out."""
        order = np.argsort(self._leaf, kind="stable")
        return self._trees._replace(
            roots=np.flatnonzero(self.class_counts.any(axis=1)),
            weight=self._weight,
            first=np.searchsorted(self._leaf[order], np.arange(len(self._weight) + 1)),
            classes=self._class[order],
            shares=(self._held / self._weight[self._leaf])[order],
        )


class _BootstrapSample:
    """The bootstrap rows of one tree. Those in ``open`` nodes remember their node from one level to the next."""

    def __init__(self, bins: np.ndarray, labels: np.ndarray, drawn: np.ndarray) -> None:
        self.bins = bins
        self.labels = labels
        self.drawn = drawn
        self.open = np.arange(len(bins))
        self._node = np.zeros(len(bins), int)

    def advance(self, tree: TreeEnsemble, positions: np.ndarray) -> np.ndarray:
        """Take one step down, drop the rows whose node has no position among the open ones, and return the others'."""
        values = self.bins.take(
            self.open * self.bins.shape[1] + tree.feature.take(self._node)
        )
        node = tree.left.take(self._node) + (values > tree.cut.take(self._node))
        stays = positions.take(node) >= 0
        self.open, self._node = self.open[stays], node[stays]
        return positions.take(self._node)


@dataclass(frozen=True)
class _Level:
    """The open ``nodes`` of a group, each tree's from its place in ``starts``, with the features they may split on."""

    binning: Binning
    clusters: np.ndarray
    seed: tuple[int, ...]
    above: TreeEnsemble
    nodes: np.ndarray
    starts: np.ndarray
    options: np.ndarray
    class_counts: np.ndarray | None

    def choose(self, counted: DataFrame) -> list[np.ndarray]:
        """Return each node's feature, cut and gain, and the bootstrap counts by side and class."""

        def split(table: pa.Table) -> pa.Table:
            cells = np.frombuffer(b"".join(table["cells"].to_pylist()), np.int64)
            counts = np.frombuffer(b"".join(table["counts"].to_pylist()), float)
            tree = table["tree"][0].as_py()
            return pa.table(
                [[tree], *([values] for values in self._split(tree, cells, counts))],
                ["tree", *_SPLIT_COLUMN_TYPES],
            )

        tasks = min(
            len(self.above.roots),
            max(get_parallelism(counted.sparkSession), partition_count(counted)),
        )
        chosen = (
            counted.mapInArrow(
                lambda batches: self._histograms(batches),
                "tree int, cells binary, counts binary",
            )
            .repartitionById(tasks, "tree")
            .groupBy("tree")
            .applyInArrow(
                split, f"tree bigint, {_build_array_schema(_SPLIT_COLUMN_TYPES)}"
            )
        )
        table = chosen.toArrow().sort_by("tree")
        return [
            table[name].combine_chunks().flatten().to_numpy()
            for name in _SPLIT_COLUMN_TYPES
        ]

    def choose_among(self, rows: _BootstrapSample) -> list[np.ndarray]:
        """Like :meth:`choose`, for a single tree whose bootstrap rows are at hand."""
        node = rows.advance(self.above, self._positions())
        cells = self._cells(rows.bins, rows.labels, rows.open, node, 0)
        return self._split(
            0,
            cells.ravel(),
            np.tile(rows.drawn.take(rows.open).astype(float), len(cells)),
        )

    def finish(self, counted: DataFrame) -> pa.Table:
        """Send each node's bootstrap rows to a task, and return the subtrees that they grow."""
        dims = self.binning.dims
        rows = counted.select(*self.binning.dims, "cluster")

        def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table, _, _, _, row, node, drawn in self._draws(batches):
                dealt = (
                    table.select([*dims, "cluster"])
                    .take(row)
                    .append_column("position", [node])
                )
                yield from dealt.append_column("drawn", [drawn]).to_batches()

        def grow(table: pa.Table) -> pa.Table:
            position = table["position"][0].as_py()
            totals = self.class_counts[
                np.searchsorted(self.starts, position, "right") - 1
            ]
            subtree = TreeGroupBuilder.subtree(
                table, dims, self.clusters, totals, (*self.seed, 1, position)
            )
            return pa.table(
                {
                    name: [values]
                    for name, values in (
                        subtree | {"node": self.nodes[position]}
                    ).items()
                }
            )

        tasks = max(
            get_parallelism(counted.sparkSession),
            min(len(self.nodes), 4 * partition_count(counted)),
        )
        dealt = counted.mapInArrow(
            deal, f"{rows.schema.toDDL()}, position bigint, drawn bigint"
        )
        grouped = dealt.repartition(tasks, "position").groupBy("position")
        subtrees = grouped.applyInArrow(
            grow,
            f"{_build_array_schema(_SUBTREE_COLUMN_TYPES)}, depth bigint, node bigint",
        )
        return subtrees.toArrow().sort_by("node")

    def _shape(self, tree: int) -> tuple[int, ...]:
        """The shape of one tree's histogram: node, option, class and bin."""
        nodes = int(self.starts[tree + 1] - self.starts[tree])
        return nodes, self.options.shape[1], len(self.clusters), self.binning.size

    def _positions(self) -> np.ndarray:
        positions = np.full(len(self.above.left), -1)
        positions[self.nodes] = np.arange(len(self.nodes))
        return positions

    def _draws(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield a table, its bins and some trees, and of each draw in an open node the tree, row, position and count.

        The same generator on the same checkpointed rows repeats the bootstrap at every level and on retries.
        """
        random = np.random.default_rng([*self.seed, TaskContext.get().partitionId()])
        positions = self._positions()
        for table in chunks(batches):
            bins = columns_to_matrix(table, self.binning.columns).astype(
                np.int32, order="C"
            )
            for part in iter_row_slices(len(self.above.roots), len(bins)):
                trees = self.above.roots[part]
                drawn = random.poisson(column(table, "weight"), (len(trees), len(bins)))
                node = positions.take(self.above.reached(bins, trees))
                used = np.flatnonzero((node >= 0) & (drawn > 0))
                ends = np.searchsorted(used, len(bins) * np.arange(len(trees) + 1))
                owner = np.repeat(np.arange(len(trees)), np.diff(ends))
                yield table, bins, trees, trees[owner], used - owner * len(
                    bins
                ), node.take(used), drawn.take(used)

    def _cells(
        self,
        bins: np.ndarray,
        labels: np.ndarray,
        row: np.ndarray,
        node: np.ndarray,
        tree,
    ) -> np.ndarray:
        """Place draws in their trees' histograms, once for each option."""
        _, tried, classes, size = self._shape(0)
        own_bins = bins.take(row * bins.shape[1] + self.options.T.take(node, axis=1))
        first_option = (
            (node - self.starts[tree]) * (tried * classes) + labels.take(row)
        ) * size
        return first_option + own_bins + np.arange(tried)[:, None] * (classes * size)

    def _histograms(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for table, bins, trees, owner, row, node, drawn in self._draws(batches):
            cells = self._cells(
                bins,
                np.searchsorted(self.clusters, column(table, "cluster")),
                row,
                node,
                owner,
            )
            counts, ends = np.broadcast_to(
                drawn.astype(float), cells.shape
            ), np.searchsorted(owner, trees, "right")
            packed = [
                aggregate_histogram(
                    cells[:, start:stop].ravel(),
                    counts[:, start:stop].ravel(),
                    math.prod(self._shape(tree)),
                )
                for tree, start, stop in zip(trees, [0, *ends], ends)
            ]
            columns = ([values.tobytes() for values in side] for side in zip(*packed))
            yield pa.record_batch(
                [trees.astype(np.int32), *columns], ["tree", "cells", "counts"]
            )

    def _split(
        self, tree: int, cells: np.ndarray, counts: np.ndarray
    ) -> list[np.ndarray]:
        """Choose one tree's splits, with rows weighted so that every class of its bootstrap weighs 1 in all."""
        _, tried, classes, size = shape = self._shape(tree)
        cells, counts = aggregate_histogram(cells, counts, math.prod(shape))
        (node, option), label = (
            np.divmod(cells // (classes * size), tried),
            cells // size % classes,
        )
        totals = (
            np.bincount(label, counts) / tried
            if self.class_counts is None
            else self.class_counts[tree]
        )
        best, cut, gain = find_best_splits(cells, counts / totals[label], shape)

        taken = option == best[node]
        sides = (2 * node + (cells % size > cut[node])) * classes + label
        sides, counts = aggregate_histogram(
            sides[taken], counts[taken], 2 * len(cut) * classes
        )
        feature = self.options[self.starts[tree] + np.arange(len(best)), best]
        return [
            feature,
            cut,
            gain,
            sides // classes + 2 * self.starts[tree],
            sides % classes,
            counts,
        ]


def _build_array_schema(kinds: dict[str, str]) -> str:
    return ", ".join(f"{name} array<{kind}>" for name, kind in kinds.items())
