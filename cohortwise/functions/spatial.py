"""Task-local spatial search: bounding boxes, tiling and nearest neighbours."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np

from cohortwise.functions.arrays import has_precision_loss, iter_squared_distances
from cohortwise.functions.nearest import MAX_TREE_DIMENSIONS, KDTree

_TILE_SIZE = 96
MAX_TILES_PER_ROUND = 256
N_PIVOTS = 32

# Up to this many boxes, comparing against all points in fixed-size batches is faster than tiling the points first.
_SMALL_BOX_COUNT = 96
_POINT_BATCH_SIZE = 1024


class Boxes(NamedTuple):
    """Axis-aligned bounding boxes, one per row."""

    low: np.ndarray
    high: np.ndarray

    def take(self, rows: np.ndarray) -> "Boxes":
        """Select the boxes at the given rows."""
        return self._make(corner[rows] for corner in self)

    def leading(self, stop: int) -> "Boxes":
        """Return plain boxes over the columns before ``stop``."""
        return Boxes(self.low[:, :stop], self.high[:, :stop])

    def gaps_to_hull(self, points: np.ndarray) -> np.ndarray:
        """Return the distance from each box to the bounding box of the points."""
        gaps = np.maximum(
            np.maximum(self.low - points.max(axis=0), points.min(axis=0) - self.high),
            0.0,
        )
        return np.sqrt(np.einsum("ij,ij->i", gaps, gaps))

    def gaps_to_each(self, points: np.ndarray) -> np.ndarray:
        """Return the distance from each point (rows) to each box (columns)."""
        sq_dists = np.zeros((len(points), len(self.low)))
        for values, low, high in zip(points.T[:, :, None], self.low.T, self.high.T):
            sq_dists += np.square(values - np.minimum(np.maximum(values, low), high))
        return np.sqrt(sq_dists)

    def groups_of(self, points: np.ndarray) -> list[np.ndarray]:
        """Partition points into groups that lie near the same boxes."""
        return Tiles(points).members


class ScaledBoxes(Boxes):
    """Bounding boxes whose columns are the coordinates followed by a squared-distance scale factor per axis."""

    def gaps_to_hull(self, points: np.ndarray) -> np.ndarray:
        """Return a lower bound on the scaled distance from each box to any of the points."""
        (low, scale), (high, _) = np.hsplit(self.low, 2), np.hsplit(self.high, 2)
        gaps = np.maximum(
            np.maximum(low - points.max(axis=0), points.min(axis=0) - high), 0.0
        )
        return np.sqrt((np.square(gaps) * scale).sum(axis=1))

    def gaps_to_each(self, points: np.ndarray) -> np.ndarray:
        """Return a lower bound on the scaled distance from each point (rows) to each box (columns)."""
        axes = zip(
            points.T[:, :, None], self.low.T, self.high.T, self.low.T[points.shape[1] :]
        )
        return np.sqrt(
            sum(
                np.square(values - values.clip(low, high)) * scale
                for values, low, high, scale in axes
            )
        )


class PivotBoxes(Boxes):
    """Bounding boxes of points whose last ``N_PIVOTS`` columns are their distances to fixed pivots.

    By the triangle inequality, the difference between two points' distances to a pivot is a lower bound on the
    distance between them. This prunes the empty corners of high-dimensional boxes.
    """

    def gaps_to_hull(self, points: np.ndarray) -> np.ndarray:
        """Return a lower bound on the distance from each box to any of the points."""
        return self.leading(-N_PIVOTS).gaps_to_hull(points[:, :-N_PIVOTS])

    def gaps_to_each(self, points: np.ndarray) -> np.ndarray:
        """Return a lower bound on the distance from each point (rows) to each box (columns)."""
        bounds = self.leading(-N_PIVOTS).gaps_to_each(points[:, :-N_PIVOTS])
        for pivot_dists, inner, outer in zip(
            *(array.T[-N_PIVOTS:] for array in (points, *self))
        ):
            np.maximum(
                bounds,
                np.maximum(
                    inner - pad_radius(pivot_dists)[:, None],
                    pivot_dists[:, None] - pad_radius(outer),
                ),
                out=bounds,
            )
        return bounds


class Tiles:
    """A spatial partitioning of points into small tiles, so that a search can prune whole tiles."""

    def __init__(self, points: np.ndarray) -> None:
        self.members: list[np.ndarray] = []
        pending = [np.arange(len(points))] if len(points) else []
        while pending:
            rows = pending.pop()
            split = (
                choose_split(points[rows], _TILE_SIZE // 4)
                if len(rows) > _TILE_SIZE
                else None
            )
            if split is None:
                self.members.append(rows)
            else:
                is_above = points[rows, split[0]] > split[1]
                pending += [rows[is_above], rows[~is_above]]
        self.sizes = np.array([len(rows) for rows in self.members], dtype=np.int64)
        self._order = self.gather(range(len(self.members)))
        self.boxes = self.outlines(points)

    def gather(self, tiles: np.ndarray | range) -> np.ndarray:
        """Return the indices of the points in the given tiles."""
        return np.concatenate(
            [np.empty(0, dtype=np.int64), *(self.members[tile] for tile in tiles)]
        )

    def outlines(self, values: np.ndarray, box_type: type[Boxes] = Boxes) -> Boxes:
        """Return each tile's bounding box over the given per-point values."""
        return box_type(
            *(
                np.asfortranarray(self.reduce(ufunc, values))
                for ufunc in (np.minimum, np.maximum)
            )
        )

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-point values by tile."""
        return ufunc.reduceat(values[self._order], np.cumsum(self.sizes) - self.sizes)


def choose_split(points: np.ndarray, min_size: int) -> tuple[int, float] | None:
    """Return the axis and threshold of a median split, or None if no split leaves ``min_size`` points on each side.

    Axes are tried in descending order of variance. Equal values stay together, so discrete features are split
    between their levels.
    """
    mid = len(points) // 2
    for axis in np.argsort(-points.var(axis=0), kind="stable"):
        values = points[:, axis]
        median = np.partition(values, mid)[mid]
        n_above = np.count_nonzero(values > median)
        n_below = np.count_nonzero(values < median)
        if max(n_above, n_below) >= min_size:
            return int(axis), (
                median if n_above > n_below else np.nextafter(median, -np.inf)
            )
    return None


def distances(left: Iterable[np.ndarray], right: Iterable[np.ndarray]) -> np.ndarray:
    """Return the Euclidean distances between corresponding points, given as one array per axis.

    Axes are always summed in the same order to preserve exact ties.
    """
    return np.sqrt(sum(np.square(a - b) for a, b in zip(left, right, strict=True)))


def sample_farthest_points(points: np.ndarray, n_samples: int) -> np.ndarray:
    """Greedily select points, each the farthest from the median and from all previously selected points."""
    samples = []
    min_dists = distances(points.T, np.median(points, axis=0))
    for _ in range(n_samples):
        samples.append(points[min_dists.argmax()])
        min_dists = np.minimum(min_dists, distances(points.T, samples[-1]))
    return np.array(samples)


def find_boxes_in_radius(
    points: np.ndarray, radius: np.ndarray, boxes: Boxes
) -> Iterator[np.ndarray]:
    """Yield two-row arrays of point and box indices, for the boxes strictly within each point's ``radius``."""
    if len(points) == 0:
        return
    candidates = np.flatnonzero(boxes.gaps_to_hull(points) < radius.max())
    boxes = boxes.take(candidates)
    batches = np.array_split(
        np.arange(len(points)), -(-len(points) // _POINT_BATCH_SIZE)
    )
    for rows in (
        batches if len(candidates) <= _SMALL_BOX_COUNT else boxes.groups_of(points)
    ):
        nearby = np.flatnonzero(boxes.gaps_to_hull(points[rows]) < radius[rows].max())
        point_idx, box_idx = np.nonzero(
            boxes.take(nearby).gaps_to_each(points[rows]) < radius[rows, None]
        )
        yield np.array([rows[point_idx], candidates[nearby[box_idx]]])


def pad_radius(radius: np.ndarray) -> np.ndarray:
    """Increase a radius slightly, so that points on the boundary are included despite rounding in distance bounds."""
    return np.nextafter(radius * (1 + 1e-12), np.inf)


def find_candidates_in_radius(
    queries: np.ndarray, radius: np.ndarray, tiles: Tiles, boxes: Boxes
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of query indices with the sorted point indices of tiles whose ``boxes`` are within ``radius``.

    No pair is yielded twice. Nearer tiles come first, and the caller may shrink ``radius`` in place while iterating.
    """
    for rows in boxes.groups_of(queries):
        query_batch = queries[rows]
        lower_bounds = boxes.gaps_to_hull(query_batch)
        remaining = np.argsort(
            lower_bounds + boxes.gaps_to_hull(np.median(query_batch, axis=0)[None])
        )
        round_size = 2
        while len(
            remaining := remaining[
                lower_bounds[remaining] < pad_radius(radius[rows].max())
            ]
        ):
            tile_batch = remaining[:round_size]
            remaining = remaining[round_size:]
            round_size = min(2 * round_size, 32)
            in_range = boxes.take(tile_batch).gaps_to_each(query_batch) < pad_radius(
                radius[rows, None]
            )
            if in_range.any():
                yield rows[in_range.any(axis=1)], np.sort(
                    tiles.gather(tile_batch[in_range.any(axis=0)])
                )


def find_nearest_in_radius(
    queries: np.ndarray,
    radius: np.ndarray,
    tiles: Tiles,
    boxes: Boxes,
    distance_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of and distance to each query's nearest point within ``radius``, or -1 and infinity.

    Ties resolve to the lowest index. ``distance_fn`` maps query indices and point indices to a distance matrix.
    It may use any metric for which the distances to ``boxes`` are lower bounds.
    """
    nearest_idx = np.full(len(queries), -1)
    min_dists = radius.astype(float)
    for rows, candidates in find_candidates_in_radius(queries, min_dists, tiles, boxes):
        dists = distance_fn(rows, candidates)
        best_idx = candidates[dists.argmin(axis=1)]
        best_dists = dists.min(axis=1)
        wins_tie = (best_dists < np.inf) & (
            (nearest_idx[rows] < 0) | (best_idx < nearest_idx[rows])
        )
        is_better = (best_dists < min_dists[rows]) | (
            best_dists == min_dists[rows]
        ) & wins_tie
        nearest_idx[rows[is_better]], min_dists[rows[is_better]] = (
            best_idx[is_better],
            best_dists[is_better],
        )
    return nearest_idx, np.where(nearest_idx < 0, np.inf, min_dists)


def find_nearest_with_other_label(
    queries: np.ndarray,
    query_labels: np.ndarray,
    radius: np.ndarray,
    points: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run :func:`find_nearest_in_radius` with Euclidean distance, excluding points that share the query's label."""

    def compute_masked_distances(
        rows: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        return np.where(
            query_labels[rows, None] == labels[candidates],
            np.inf,
            distances(queries[rows].T[:, :, None], points[candidates].T),
        )

    tiles = Tiles(points)
    return find_nearest_in_radius(
        queries, radius, tiles, tiles.boxes, compute_masked_distances
    )


def find_nearest_point(
    queries: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of and distance to each query's nearest point. ``points`` must not be empty."""
    if points.shape[1] <= MAX_TREE_DIMENSIONS:
        nearest_idx, min_dists = KDTree(points).nearest(queries)
        return np.maximum(nearest_idx, 0), min_dists
    nearest_idx = np.empty(len(queries), dtype=np.int64)
    min_dists = np.empty(len(queries))
    for rows, indices, dists in find_nearest_neighbours(queries, points, 1):
        nearest_idx[rows], min_dists[rows] = indices[:, 0], dists[:, 0]
    return nearest_idx, min_dists


def find_nearest_neighbours(
    queries: np.ndarray, points: np.ndarray, k: int, radius: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of query rows with the indices of and distances to their ``k`` nearest points, nearest first.

    Points at or beyond a query's ``radius`` may be missed; the unfilled entries then have an infinite distance.
    """
    tiles, k = Tiles(points), min(k, len(points))
    query_tiles = tiles if queries is points else Tiles(queries)
    points, coords = np.ascontiguousarray(points), np.ascontiguousarray(points.T)
    pending = list(query_tiles.members)
    while pending:
        rows = pending.pop()
        query_batch = queries[rows]
        batch_radius = np.full(len(rows), np.inf) if radius is None else radius[rows]
        origin = query_batch[
            distances(
                query_batch.T, np.sort(query_batch, axis=0)[len(rows) // 2]
            ).argmin()
        ]
        indices, sq_dists = _search_tiles_in_rounds(
            query_batch, origin, batch_radius, points, tiles, k
        )

        # The search ranks by a fast matrix product, so recompute exact distances for the neighbours it finds.
        # Queries too far from the origin for that product to be precise are retried as a separate batch.
        dists = np.where(
            sq_dists < np.inf,
            distances(query_batch.T[:, :, None], (x.take(indices) for x in coords)),
            np.inf,
        )
        needs_retry = has_precision_loss(
            np.square(np.minimum(dists.max(axis=1), batch_radius)), query_batch, origin
        )
        if needs_retry.any():
            pending.append(rows[needs_retry])
            rows, indices, dists = (
                rows[~needs_retry],
                indices[~needs_retry],
                dists[~needs_retry],
            )
        order = (
            np.argsort(dists, axis=1, kind="stable") + k * np.arange(len(rows))[:, None]
        )
        yield rows, indices.take(order), dists.take(order)


def _search_tiles_in_rounds(
    queries: np.ndarray,
    origin: np.ndarray,
    radius: np.ndarray,
    points: np.ndarray,
    tiles: Tiles,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Search tiles nearest first, in rounds of increasing size; each round shrinks the radii and prunes more tiles.

    Point indices are packed into the low bits of the squared distances, so one integer partition selects both.
    """
    lower_bounds = tiles.boxes.gaps_to_hull(queries)
    index_mask = (1 << len(points).bit_length()) - 1
    top_k = np.full((len(queries), k), np.inf).view(np.int64)
    remaining = np.argsort(lower_bounds + tiles.boxes.gaps_to_hull(origin[None]))
    round_size = 4 + 4 * k // _TILE_SIZE
    while len(remaining := remaining[lower_bounds[remaining] < radius.max()]):
        tile_batch = remaining[:round_size]
        remaining = remaining[round_size:]
        round_size = min(8 * round_size, MAX_TILES_PER_ROUND)
        in_range = tiles.boxes.take(tile_batch).gaps_to_each(queries) < radius[:, None]
        active_rows = np.flatnonzero(in_range.any(axis=1))
        candidates = tiles.gather(tile_batch[in_range.any(axis=0)])
        for row_slice, sq_dists in iter_squared_distances(
            queries[active_rows], points.take(candidates, axis=0), origin
        ):
            rows = active_rows[row_slice]
            packed = sq_dists.view(np.int64)
            packed &= ~index_mask
            packed |= candidates
            merged = np.concatenate([top_k[rows], packed], axis=1)
            merged.partition(k - 1, axis=1)
            top_k[rows] = merged[:, :k]
        radius = np.minimum(radius, np.sqrt((top_k[:, -1] & ~index_mask).view(float)))
    top_k.sort(axis=1)
    return top_k & index_mask, (top_k & ~index_mask).view(float)
