"""Exact nearest-centroid search for integer vectors, pruned by Ptolemy's inequality (Hetland et al., 2013).

For any pivots p and q, Euclidean distance satisfies d(x, c) >= |d(x, p) d(c, q) - d(x, q) d(c, p)| / d(p, q). Pivots
are fixed, so a vector's distances to them are computed once, and a bound costs two products per pair in any dimension.
"""

from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np

from cohortwise.functions.arrays import iter_row_slices, argmin_by_group

# Pivot distances are cached in single precision. Each product is adjusted by this relative tolerance to loosen the
# bound, which covers the float32 rounding error and all later rounding with a wide margin.
_ROUNDING_TOLERANCE = 2.0**-21

_BOUNDS_PER_BATCH = 1 << 15


class NearestCentroids(NamedTuple):
    """Each vector's nearest centroid and squared distance to it, plus the number of exact distances computed."""

    cluster: np.ndarray
    distance: np.ndarray
    n_measured: int


@dataclass(frozen=True)
class Pivots:
    """Fixed pivot points and the ``pairs`` used for lower bounds, stored as (index, index, distance) tuples."""

    points: np.ndarray
    pairs: list[tuple[int, int, float]]

    @classmethod
    def paired(cls, points: np.ndarray) -> "Pivots":
        """Create pivots using all pairs of distinct points."""
        pairs = [
            (p, q, compute_exact_squared_distances(points[p], points[q]) ** 0.5)
            for p, q in combinations(range(len(points)), 2)
        ]
        return cls(points, [pair for pair in pairs if pair[2] > 0])

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Return the distance from each vector (rows) to each pivot (columns), as float32 for caching."""
        return np.sqrt(
            [compute_exact_squared_distances(vectors, pivot) for pivot in self.points]
        ).T.astype(np.float32, order="C")

    def lower_bounds(
        self, vector_dists: np.ndarray, centroid_dists: np.ndarray
    ) -> np.ndarray:
        """Compute distance lower bounds between vectors (rows) and centroids (columns) from their pivot distances."""
        vector_dists = vector_dists.astype(np.float64)
        centroid_dists = centroid_dists.astype(np.float64)
        bounds = np.zeros((len(vector_dists), len(centroid_dists)))
        for p, q, pair_dist in self.pairs:
            for i, j in ((p, q), (q, p)):
                factors = (
                    np.array(
                        [
                            centroid_dists[:, j] * (1 - _ROUNDING_TOLERANCE),
                            -centroid_dists[:, i] * (1 + _ROUNDING_TOLERANCE),
                        ]
                    )
                    / pair_dist
                )
                np.maximum(bounds, vector_dists[:, [i, j]] @ factors, out=bounds)
        return bounds

    def nearest(
        self, vectors: np.ndarray, pivot_dists: np.ndarray, centroids: np.ndarray
    ) -> NearestCentroids:
        """Find each vector's nearest centroid using its cached ``pivot_dists``, breaking ties by lowest index.

        The distance to the centroid with the smallest lower bound is computed first, and centroids whose bound exceeds
        it are pruned. All candidate distances use integer arithmetic, so rounding never affects the result.
        """
        cluster = np.empty(len(vectors), np.int32)
        distance = np.empty(len(vectors), np.int64)
        n_measured = 0
        centroid_pivot_dists = self.distances(centroids)
        for row_slice in iter_row_slices(
            len(vectors), len(centroids), _BOUNDS_PER_BATCH
        ):
            batch, bounds = vectors[row_slice], self.lower_bounds(
                pivot_dists[row_slice], centroid_pivot_dists
            )
            all_rows = np.arange(len(batch))
            initial_clusters = bounds.argmin(axis=1)
            initial_sq_dists = compute_exact_squared_distances(
                batch, centroids[initial_clusters]
            )
            bounds[all_rows, initial_clusters] = np.inf
            rows, candidates = np.nonzero(
                bounds <= np.sqrt(initial_sq_dists)[:, None] * (1 + _ROUNDING_TOLERANCE)
            )
            candidate_sq_dists = (
                compute_exact_squared_distances(
                    batch[rows[chunk]], centroids[candidates[chunk]]
                )
                for chunk in iter_row_slices(len(rows), batch.shape[1])
            )
            rows, candidates, sq_dists = (
                np.append(all_rows, rows),
                np.append(initial_clusters, candidates),
                np.hstack([initial_sq_dists, *candidate_sq_dists]),
            )
            centroid_order = np.argsort(candidates, kind="stable")
            best = centroid_order[
                argmin_by_group(rows[centroid_order], sq_dists[centroid_order])
            ]
            cluster[row_slice], distance[row_slice], n_measured = (
                candidates[best],
                sq_dists[best],
                n_measured + len(sq_dists),
            )
        return NearestCentroids(cluster, distance, n_measured)


def compute_exact_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the exact squared distances between corresponding integer vectors."""
    diffs = np.subtract(left, right, dtype=np.int64)
    return np.einsum("...i,...i->...", diffs, diffs)
