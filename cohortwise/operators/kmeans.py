"""K-means for many candidate models at once, in a small number of passes over the data.

A search over ten values of k with ten initialisations each would be a hundred separate MLlib fits of up to
300 passes. Here one pass summarises all points and the initialisations converge on that summary as parallel
tasks. Each trial's best initialisation is selected by its inertia over all points, and these are refined
together by Lloyd iterations: one scan per iteration, regardless of the number of candidates.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortwise.functions.arrays import (
    column,
    columns_to_matrix,
    nearest,
    argmin_by_group,
    sum_by_label,
)
from cohortwise.functions.distances import squared_distances_expr
from cohortwise.operators.points import sum_over_partitions
from cohortwise.operators.summary import Cells, collect_cluster_summaries
from cohortwise.runtime import get_parallelism

MAX_STEPS = 300
SUMMARY_CELLS = 2048

# A fit has not converged while its next iteration would move a centre by more than this fraction of its cluster's
# radius or by more than this absolute distance.
_SHIFT_TOLERANCE = 0.01
_DISTANCE_TOLERANCE = 0.02


@dataclass(frozen=True)
class Trial:
    """Parameters of one candidate model: the number of centres, the random seed and the weight column.

    Lloyd iterations continue while the fraction of customers reassigned to another cluster exceeds ``tolerance``.
    """

    k: int
    seed: int = 42
    weight: str = "weight"
    tolerance: float = 0.002


@dataclass(frozen=True)
class KMeansFit:
    """Cluster centres with the count, inertia and mean offset of the points assigned to each."""

    centres: np.ndarray
    sizes: np.ndarray
    inertias: np.ndarray
    offsets: np.ndarray

    @property
    def means(self) -> np.ndarray:
        """The cluster means; an empty cluster keeps its centre."""
        return self.centres + self.offsets

    @property
    def within_squares(self) -> float:
        """The within-cluster sum of squares about the means, which depends only on the assignments."""
        return float(self.moved_to_means().inertias.sum())

    @property
    def is_steady(self) -> bool:
        """Whether every centre's offset is small compared with its cluster's radius."""
        return bool(
            np.all(
                self.sizes * np.square(self.offsets).sum(axis=1)
                <= _SHIFT_TOLERANCE**2 * self.inertias
            )
        )

    @property
    def is_centred(self) -> bool:
        """Whether every offset is within both the relative and absolute tolerance, allowing for rounding error."""
        excess = np.maximum(
            np.abs(self.offsets) - 2 * np.spacing(np.abs(self.centres)), 0
        )
        return self.is_steady and bool(
            np.linalg.norm(excess, axis=1).max() <= _DISTANCE_TOLERANCE
        )

    def take(self, clusters: np.ndarray) -> "KMeansFit":
        """Select clusters by index, in the given order."""
        return KMeansFit(
            self.centres[clusters],
            self.sizes[clusters],
            self.inertias[clusters],
            self.offsets[clusters],
        )

    def largest_first(self) -> "KMeansFit":
        """Renumber the clusters by descending size, so that identical clusterings get identical labels."""
        return self.take(np.lexsort((*self.centres.T[::-1], -self.sizes)))

    def occupied(self) -> "KMeansFit":
        """Drop empty clusters, which occur when there are fewer distinct points than centres."""
        return self.take(np.flatnonzero(self.sizes))

    def moved_to_means(self) -> "KMeansFit":
        """Move the centres to their cluster means without reassigning any point."""
        inertias = np.maximum(
            self.inertias - self.sizes * np.square(self.offsets).sum(axis=1), 0.0
        )
        return KMeansFit(self.means, self.sizes, inertias, np.zeros_like(self.offsets))


def fit_kmeans(
    points: DataFrame, dims: Sequence[str], trials: Sequence[Trial], starts: int = 10
) -> list[KMeansFit]:
    """Fit each trial from the best of ``starts`` k-means++ initialisations. Clusters are numbered largest first."""
    fits = _select_best_starts(points, dims, trials, starts)
    active = range(len(trials))
    for _ in range(MAX_STEPS):
        if not (active := [i for i in active if fits[i].inertias.any()]):
            break
        steps = [
            (
                _update_centres(points, dims, fits[i], trials[i]),
                fits[i].centres,
                trials[i].weight,
            )
            for i in active
        ]
        for i, (fit, reassigned) in zip(
            list(active), run_lloyd_step(points, dims, steps)
        ):
            if (
                fits[i].sizes.all()
                and fits[i].is_centred
                and reassigned <= trials[i].tolerance * fit.sizes.sum()
            ):
                active.remove(i)
            else:
                fits[i] = fit
    return [fit.largest_first() for fit in fits]


def warm_start(
    points: DataFrame,
    dims: Sequence[str],
    centres: np.ndarray,
    max_steps: int = MAX_STEPS,
) -> KMeansFit:
    """Run Lloyd iterations from the given centres until no point changes cluster. Centre order is preserved.

    The centre of an empty cluster is left unchanged.
    """
    prev_centres = None
    for _ in range(max_steps):
        [(fit, reassigned)] = run_lloyd_step(
            points, dims, [(centres, prev_centres, "weight")]
        )
        if prev_centres is not None and reassigned == 0:
            break
        prev_centres, centres = centres, fit.means
    return fit.moved_to_means()


def fit_minibatch(
    points: DataFrame,
    dims: Sequence[str],
    trial: Trial,
    batch_size: int = 8192,
    max_passes: int = 100,
    starts: int = 20,
) -> KMeansFit:
    """Fit mini-batch k-means, in which each centre is the running mean of all points ever assigned to it.

    A Spark job per batch would be dominated by overhead. Instead each task processes its partition in
    random mini-batches, starting from the shared centres; since running means can be combined, the
    partial sums are merged after each pass. Training stops early once the centres converge.
    """
    [initial_fit] = _select_best_starts(points, dims, [trial], starts)
    centres = initial_fit.means
    counts = np.zeros(trial.k)
    for epoch in range(max_passes):
        fit = _run_minibatch_pass(
            points, dims, trial, centres, counts, batch_size, epoch
        )
        centres = update_running_means(centres, counts, fit)
        counts = counts + fit.sizes
        if KMeansFit(
            fit.centres, fit.sizes, fit.inertias, centres - fit.centres
        ).is_steady:
            break
    [(fit, _)] = run_lloyd_step(points, dims, [(centres, None, trial.weight)])
    return fit.largest_first()


def update_running_means(
    centres: np.ndarray, weights: np.ndarray, batch: KMeansFit
) -> np.ndarray:
    """Merge a batch into centres that are the running means of ``weights`` points."""
    return (
        centres
        + (batch.means - centres)
        * (batch.sizes / np.maximum(weights + batch.sizes, 1))[:, None]
    )


def run_lloyd_step(
    points: DataFrame,
    dims: Sequence[str],
    steps: Sequence[tuple[np.ndarray, np.ndarray | None, str]],
) -> list[tuple[KMeansFit, float]]:
    """Assign all points to clusters for several models in one scan.

    Each step holds the current centres, the previous centres or None, and the weight column. Each fit
    is returned with the total weight of the points reassigned between the two sets of centres.
    """

    def compute_partial_sums(tables: Iterable[pa.Table]) -> Iterator[np.ndarray]:
        for table in tables:
            vectors = columns_to_matrix(table, dims)
            parts = []
            for centres, prev_centres, weight_column in steps:
                weight = column(table, weight_column)
                labels, sq_distances = nearest(vectors, centres)
                reassigned = (
                    0
                    if prev_centres is None
                    else weight[labels != nearest(vectors, prev_centres)[0]].sum()
                )
                parts += [
                    _compute_cluster_sums(
                        vectors, weight, centres, labels, sq_distances
                    ).ravel(),
                    [reassigned],
                ]
            yield np.concatenate(parts)

    end_offsets = np.cumsum(
        [len(centres) * (len(dims) + 2) + 1 for centres, _, _ in steps]
    )
    totals = np.split(
        sum_over_partitions(points, end_offsets[-1], compute_partial_sums),
        end_offsets[:-1],
    )
    return [
        (_build_fit(centres, total[:-1]), total[-1])
        for (centres, _, _), total in zip(steps, totals)
    ]


def _compute_cluster_sums(
    vectors: np.ndarray,
    weight: np.ndarray,
    centres: np.ndarray,
    labels: np.ndarray,
    sq_distances: np.ndarray,
) -> np.ndarray:
    """Sum, per cluster, the weights, the squared distances and the offsets from the centre."""
    terms = (
        np.vstack(
            [np.ones(len(labels)), sq_distances, vectors.T - centres.T[:, labels]]
        )
        * weight
    )
    return sum_by_label(labels, terms.T, len(centres))


def _build_fit(centres: np.ndarray, sums: np.ndarray) -> KMeansFit:
    sums = sums.reshape(len(centres), -1)
    return KMeansFit(
        centres, sums[:, 0], sums[:, 1], sums[:, 2:] / np.maximum(sums[:, :1], 1)
    )


def _run_minibatch_pass(
    points: DataFrame,
    dims: Sequence[str],
    trial: Trial,
    centres: np.ndarray,
    counts: np.ndarray,
    batch_size: int,
    epoch: int,
) -> KMeansFit:
    def fit_partition(tables: Iterable[pa.Table]) -> Iterator[np.ndarray]:
        rng = np.random.default_rng(
            [trial.seed, epoch, TaskContext.get().partitionId()]
        )
        local_centres = centres
        total = np.zeros((trial.k, len(dims) + 2))
        for table in tables:
            vectors = columns_to_matrix(table, dims)
            weight = column(table, trial.weight)
            for batch in np.split(
                rng.permutation(len(weight)), range(batch_size, len(weight), batch_size)
            ):
                total += _compute_cluster_sums(
                    vectors[batch],
                    weight[batch],
                    centres,
                    *nearest(vectors[batch], local_centres),
                )
                local_centres = update_running_means(
                    centres, counts, _build_fit(centres, total)
                )
        yield total.ravel()

    return _build_fit(
        centres, sum_over_partitions(points, trial.k * (len(dims) + 2), fit_partition)
    )


def _update_centres(
    points: DataFrame, dims: Sequence[str], fit: KMeansFit, trial: Trial
) -> np.ndarray:
    """Move the centres to their means, and reseed one empty cluster at the point farthest from its nearest centre."""
    centres = fit.means
    if not fit.sizes.all():
        min_sq_distance = expr(f"array_min({squared_distances_expr(dims, centres)})")
        farthest = (
            points.filter(f"{trial.weight} > 0")
            .select(*dims)
            .orderBy(min_sq_distance.desc(), *dims)
            .first()
        )
        centres[fit.sizes.argmin()] = farthest
    return centres


def _select_best_starts(
    points: DataFrame, dims: Sequence[str], trials: Sequence[Trial], starts: int
) -> list[KMeansFit]:
    """Evaluate the distinct initialisations on all points in one scan, and return the best fit for each trial."""
    trial_ids, candidates = _settled_starts(points, dims, trials, starts)
    steps = [
        (centres, None, trials[trial_id].weight)
        for trial_id, centres in zip(trial_ids, candidates)
    ]
    fits = [fit for fit, _ in run_lloyd_step(points, dims, steps)]
    return [
        fits[best]
        for best in argmin_by_group(
            trial_ids, np.array([fit.within_squares for fit in fits])
        )
    ]


def _settled_starts(
    points: DataFrame, dims: Sequence[str], trials: Sequence[Trial], starts: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Fit all initialisations on a summary of the points; return each distinct result's trial index and centres."""
    weight_columns = sorted({trial.weight for trial in trials})

    def build_weighted_cells(table: pa.Table) -> Iterator[tuple[str, Cells]]:
        vectors = columns_to_matrix(table, dims)
        return (
            (name, Cells.of(vectors, column(table, name))) for name in weight_columns
        )

    summaries = collect_cluster_summaries(
        points, dims, build_weighted_cells, SUMMARY_CELLS
    )
    if len(summaries) < len(weight_columns):
        raise ValueError("There are no customers to cluster")

    def fit_starts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [divmod(int(run_id), len(trials)) for run_id in column(batch, "id")]
            fits = []
            for start_id, trial_id in runs:
                trial = trials[trial_id]
                cells = summaries[trial.weight]
                rng = np.random.default_rng([trial.seed, trial.k, start_id])
                fits.append(_run_local_lloyd(cells, _seed_centres(cells, trial.k, rng)))
            yield pa.record_batch(
                {
                    "trial": [trial_id for _, trial_id in runs],
                    "inertia": [inertia for _, inertia in fits],
                    "centres": [centres.ravel() for centres, _ in fits],
                }
            )

    spark = points.sparkSession
    n_runs = len(trials) * starts
    runs_df = spark.range(0, n_runs, numPartitions=min(n_runs, get_parallelism(spark)))
    results = runs_df.mapInArrow(
        fit_starts, "trial bigint, inertia double, centres array<double>"
    ).toArrow()
    _, unique_indices = np.unique(
        columns_to_matrix(results, ["trial", "inertia"]), axis=0, return_index=True
    )
    centres = [
        flat.reshape(-1, len(dims))
        for flat in column(results, "centres")[unique_indices]
    ]
    return column(results, "trial")[unique_indices], centres


def _seed_centres(cells: Cells, k: int, rng: np.random.Generator) -> np.ndarray:
    """Run greedy k-means++: sample candidate cells in proportion to cost, and keep the one that reduces it most."""
    chosen, min_sq_distances, cost = [], np.inf, cells.weight
    for i in range(k):
        candidates = rng.choice(
            len(cost), size=2 + int(np.log(k)) if i else 1, p=cost / cost.sum()
        )
        candidate_sq_distances = [
            np.minimum(
                min_sq_distances, np.square(cells.mean - cells.mean[j]).sum(axis=1)
            )
            for j in candidates
        ]
        best = np.argmin(
            [sq_distances @ cells.weight for sq_distances in candidate_sq_distances]
        )
        chosen.append(candidates[best])
        min_sq_distances = candidate_sq_distances[best]
        cost = (
            min_sq_distances * cells.weight if min_sq_distances.any() else cells.weight
        )
    return cells.mean[chosen]


def _run_local_lloyd(cells: Cells, centres: np.ndarray) -> tuple[np.ndarray, float]:
    """Run Lloyd iterations on the cells until none changes cluster; return the centres and their inertia."""
    vectors = np.asfortranarray(cells.mean)
    prev_labels = None
    for _ in range(MAX_STEPS):
        labels, sq_distances = nearest(vectors, centres)
        if np.array_equal(labels, prev_labels):
            break
        prev_labels = labels
        centres = _build_fit(
            centres,
            _compute_cluster_sums(vectors, cells.weight, centres, labels, sq_distances),
        ).means
    return centres, float(sq_distances @ cells.weight)
