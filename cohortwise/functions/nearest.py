"""Task-local nearest neighbour search using batched k-d tree traversal."""

import numpy as np

_LEAF_SIZE = 12

# Queries per traversal batch, and the maximum number of (query, node) pairs visited per step.
_QUERY_BATCH_SIZE = 4096
_VISIT_BATCH_SIZE = 16_384

# Above this many dimensions, bounding boxes prune too little to justify the traversal.
MAX_TREE_DIMENSIONS = 8


class KDTree:
    """A k-d tree over a non-empty set of points, split recursively at the mean of the widest axis.

    The distance between two points is ``sqrt(squared distance / sum of their scales)``, which is Euclidean with the
    default ``scales``. Distances and their bounds are summed over the axes in the same order to preserve exact ties.
    """

    def __init__(self, points: np.ndarray, scales: np.ndarray | float = 0.5) -> None:
        coords = _stack_with_scales(points, scales)
        self._count = len(points)
        members = np.arange(len(points))
        sizes = np.array([len(points)])
        n_nodes = 0
        levels = []
        while len(sizes):
            starts, nodes, should_split = (
                np.cumsum(sizes) - sizes,
                np.arange(len(sizes)),
                sizes > _LEAF_SIZE,
            )
            member_coords, indices = coords.take(members, axis=1), np.arange(
                len(members)
            )
            low, high = (
                ufunc.reduceat(member_coords, starts, axis=1)
                for ufunc in (np.minimum, np.maximum)
            )
            axis = (high - low)[:-1].argmax(axis=0)
            node = np.repeat(nodes, sizes)
            values = member_coords.take(axis[node] * len(indices) + indices)
            axis_min = low[axis, nodes]
            axis_max = high[axis, nodes]
            threshold = np.clip(
                np.add.reduceat(values, starts) / sizes,
                axis_min,
                np.nextafter(axis_max, axis_min),
            )
            leaf_slots = starts[~should_split, None] + np.minimum(
                np.arange(_LEAF_SIZE), sizes[~should_split, None] - 1
            )
            n_nodes += len(sizes)
            lower_child = np.where(
                should_split, n_nodes + 2 * np.cumsum(should_split) - 2, -1
            )
            levels.append(
                (low, high, axis, threshold, lower_child, members[leaf_slots].T)
            )

            # If all points in a node are identical, they lie on the split plane, so alternate them between children.
            child = 2 * node + np.where(
                (axis_min == axis_max)[node], indices & 1, values > threshold[node]
            )
            child = child[should_split[node]]
            members = members[should_split[node]]
            members = members[
                np.argsort(
                    child.astype(np.min_scalar_type(2 * len(sizes))), kind="stable"
                )
            ]
            sizes = np.bincount(child, minlength=2 * len(sizes))[
                np.repeat(should_split, 2)
            ]
        (
            self._low,
            self._high,
            self._axis,
            self._cut,
            self._lower_child,
            self._members,
        ) = map(np.hstack, zip(*levels))
        self._leaf, self._held = np.cumsum(self._lower_child < 0) - 1, coords.take(
            self._members, axis=1
        )

    def nearest(
        self,
        queries: np.ndarray,
        radius: np.ndarray | float = np.inf,
        scales: np.ndarray | float = 0.5,
        exclude_idx: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of and distance to each query's nearest point within ``radius``, or -1 and infinity.

        Ties resolve to the lowest index. ``exclude_idx`` gives one point to skip per query, such as the query itself.
        """
        query_coords = _stack_with_scales(queries, scales)
        nearest_idx = np.full(len(queries), self._count)
        min_dists = np.full(len(queries), radius, dtype=float)

        def scan_leaves(rows: np.ndarray, leaves: np.ndarray) -> None:
            sq_dists = np.zeros((_LEAF_SIZE, len(rows)))
            for values, leaf_values in zip(query_coords[:-1], self._held):
                offsets = leaf_values.take(leaves, axis=1)
                offsets -= values.take(rows)
                sq_dists += np.square(offsets, out=offsets)
            dists = np.sqrt(
                sq_dists
                / (self._held[-1].take(leaves, axis=1) + query_coords[-1].take(rows))
            )
            members = self._members.take(leaves, axis=1)
            if exclude_idx is not None:
                dists[members == exclude_idx.take(rows)] = np.inf
            leaf_min = dists.min(axis=0)
            nearest_idx[rows[leaf_min < min_dists[rows]]] = self._count
            np.minimum.at(min_dists, rows, leaf_min)
            best = np.flatnonzero((leaf_min == min_dists[rows]) & (leaf_min < np.inf))
            np.minimum.at(
                nearest_idx, rows[best], members[dists[:, best].argmin(axis=0), best]
            )

        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch_rows = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(queries)))
            leaf_nodes, (rows, nodes, sq_dists) = self._descend(
                query_coords, batch_rows
            )
            scan_leaves(batch_rows, self._leaf[leaf_nodes])
            in_range = self._bound(
                query_coords, rows, nodes, sq_dists
            ) <= min_dists.take(rows)
            pending = [(rows[in_range], nodes[in_range])]
            while pending:
                rows, nodes = pending.pop()
                if len(rows) > _VISIT_BATCH_SIZE:
                    pending += zip(np.array_split(rows, 2), np.array_split(nodes, 2))
                    continue
                in_range = self._bound(
                    query_coords, rows, nodes, self._gaps(query_coords, rows, nodes)
                ) <= min_dists.take(rows)
                lower_child = self._lower_child.take(nodes)
                leaf_idx = np.flatnonzero(in_range & (lower_child < 0))
                internal_idx = np.flatnonzero(in_range & (lower_child >= 0))
                if len(leaf_idx):
                    scan_leaves(rows[leaf_idx], self._leaf[nodes[leaf_idx]])
                if len(internal_idx):
                    pending.append(
                        (
                            np.repeat(rows[internal_idx], 2),
                            (lower_child[internal_idx, None] + [0, 1]).ravel(),
                        )
                    )
        return np.where(nearest_idx < self._count, nearest_idx, -1), np.where(
            nearest_idx < self._count, min_dists, np.inf
        )

    def _descend(
        self, query_coords: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the leaf node of each query and the branches skipped. ``rows`` must be consecutive.

        Skipped branches are three arrays: query row, node and squared distance to the split plane.
        """
        first_row = rows[0]
        leaf_nodes = np.zeros_like(rows)
        nodes = np.zeros_like(rows)
        skipped = [(rows[:0], nodes[:0], np.empty(0))]
        while (
            is_internal := (lower_child := self._lower_child.take(nodes)) >= 0
        ).any():
            rows = rows[is_internal]
            nodes = nodes[is_internal]
            lower_child = lower_child[is_internal]
            offsets = query_coords.take(
                self._axis.take(nodes) * query_coords.shape[1] + rows
            ) - self._cut.take(nodes)
            leaf_nodes[rows - first_row] = nodes = lower_child + (offsets > 0)
            skipped.append((rows, lower_child + (offsets <= 0), np.square(offsets)))
        return leaf_nodes, list(map(np.concatenate, zip(*skipped)))

    def _gaps(
        self, query_coords: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        sq_dists = np.zeros(len(rows))
        for values, low, high in zip(
            query_coords[:-1].take(rows, axis=1), self._low, self._high
        ):
            sq_dists += np.square(
                values
                - np.minimum(np.maximum(values, low.take(nodes)), high.take(nodes))
            )
        return sq_dists

    def _bound(
        self,
        query_coords: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray,
        sq_dists: np.ndarray,
    ) -> np.ndarray:
        return np.sqrt(
            sq_dists / (query_coords[-1].take(rows) + self._high[-1].take(nodes))
        )


def _stack_with_scales(points: np.ndarray, scales: np.ndarray | float) -> np.ndarray:
    """Transpose points to one row per axis and append their scales as the last row."""
    coords = np.empty((points.shape[1] + 1, len(points)))
    coords[:-1], coords[-1] = points.T, scales
    return coords
