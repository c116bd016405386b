"""Clustering quality metrics computed over all customers, and selection of k based on them."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortwise.columns import NOISE_LABEL
from cohortwise.functions.arrays import (
    chunks,
    column,
    columns_to_matrix,
    matrix_to_columns,
    nearest,
    iter_row_slices,
)
from cohortwise.functions.sql import to_sql_literal
from cohortwise.operators.exact_silhouette import exact_silhouettes
from cohortwise.operators.kmeans import KMeansFit, Trial, fit_kmeans
from cohortwise.operators.points import count_duplicates, sum_over_partitions
from cohortwise.operators.rows import drop_noise
from cohortwise.operators.sampling import sample_exact
from cohortwise.operators.search import with_best_search_result
from cohortwise.operators.silhouette import (
    CELLS_PER_CLUSTER,
    SilhouetteEstimator,
    StoredEstimator,
    can_collect_summaries,
    split_by_labelling,
    make_column_labeller,
)
from cohortwise.operators.summary import Cells, Labeller, collect_cluster_summaries
from cohortwise.runtime import checkpoint, stage

# Calinski-Harabasz grows with the row count. The composite score rescales it to at most this many
# customers, then applies the divisor to bring it to the scale of the other two metrics.
_COMPOSITE_CUSTOMERS = 30_000
_COMPOSITE_DIVISOR = 10_000

# Centroids within this fraction of their combined scatter differ only by rounding; Davies-Bouldin skips the pair.
_DISTANCE_EPSILON = 1e-12


@dataclass(frozen=True)
class QualityMetrics:
    """Quality metrics for one clustering, excluding noise. Scores are None with fewer than two clusters."""

    n_customers: int = 0
    n_clusters: int = 0
    silhouette: float | None = None
    calinski_harabasz: float | None = None
    davies_bouldin: float | None = None

    @property
    def composite(self) -> float | None:
        """Silhouette plus scaled Calinski-Harabasz minus Davies-Bouldin."""
        if self.silhouette is None:
            return None
        scaled_ch = (
            self.calinski_harabasz
            * min(1, _COMPOSITE_CUSTOMERS / self.n_customers)
            / _COMPOSITE_DIVISOR
        )
        return self.silhouette + scaled_ch - self.davies_bouldin


@dataclass(frozen=True)
class QualityTargets:
    """Quality thresholds for a run. Ranges are inclusive; ``largest_share`` is an exclusive upper bound."""

    clusters: tuple[int, int] = (6, 10)
    silhouette: tuple[float, float] = (0.35, 0.45)
    largest_share: float = 0.9

    def checks(
        self, n_clusters: int, silhouette: float | None, largest_share: float | None
    ) -> dict[str, dict]:
        """Return each check's ``figure``, ``target`` and whether it is ``met``; a missing value fails its check."""

        def check_range(value: float | None, low: float, high: float) -> dict:
            return {
                "figure": value,
                "target": f"{low} to {high}",
                "met": value is not None and low <= value <= high,
            }

        is_balanced = largest_share is not None and largest_share < self.largest_share
        return {
            "cluster_count": check_range(n_clusters, *self.clusters),
            "silhouette": check_range(silhouette, *self.silhouette),
            "largest_share": {
                "figure": largest_share,
                "target": f"below {self.largest_share}",
                "met": is_balanced,
            },
        }


@dataclass(frozen=True)
class KMeansCandidate:
    """A k-means trial with its fitted model and quality metrics."""

    trial: Trial
    fit: KMeansFit
    quality: QualityMetrics


def score_labellings(
    points: DataFrame, dims: Sequence[str], labeller: Labeller, max_clusters: int
) -> dict[str, QualityMetrics]:
    """Score any number of labellings, with at most ``max_clusters`` clusters in total, in two passes.

    The first pass computes cluster summaries, which determine Calinski-Harabasz. The second compares
    every point with the summaries to get the mean silhouette and Davies-Bouldin. Only the silhouette
    is approximate.
    """
    if not can_collect_summaries(max_clusters):
        labellings = split_by_labelling(_materialise_labellings(points, dims, labeller))
        return {
            name: _score_with_joins(labelled_df, dims)
            for name, labelled_df in labellings.items()
        }
    summaries = collect_cluster_summaries(points, dims, labeller, CELLS_PER_CLUSTER)
    estimators = {
        name: SilhouetteEstimator(summary) for name, summary in summaries.items()
    }
    counts = [len(estimator.clusters.weight) for estimator in estimators.values()]
    slices = {
        name: slice(end - count, end)
        for name, count, end in zip(estimators, counts, np.cumsum(counts))
    }

    def compute_partial_sums(tables: Iterable[pa.Table]) -> Iterator[np.ndarray]:
        for table in tables:
            sums = np.zeros((2, sum(counts)))
            for name, cells in labeller(table):
                clusters = estimators[name].clusters
                cluster_idx = np.searchsorted(clusters.cluster, cells.cluster)
                distances = np.linalg.norm(
                    cells.mean - clusters.mean[cluster_idx], axis=1
                )
                for row, values in enumerate(
                    (estimators[name].scores(cells.mean, cells.cluster), distances)
                ):
                    sums[row, slices[name]] += np.bincount(
                        cluster_idx, cells.weight * values, len(clusters.weight)
                    )
            yield sums.ravel()

    if not estimators:
        return {}
    totals = sum_over_partitions(points, 2 * sum(counts), compute_partial_sums).reshape(
        2, -1
    )
    return {
        name: _build_quality_metrics(estimator.clusters, *totals[:, slices[name]])
        for name, estimator in estimators.items()
    }


def score_clusters(
    points: DataFrame, dims: Sequence[str], max_clusters: int
) -> QualityMetrics:
    """Score the ``cluster`` column of materialised weighted points, excluding noise."""
    members_df = drop_noise(points).selectExpr(
        "'' AS labelling", "cluster", "weight", *dims
    )
    return score_labellings(
        members_df, dims, make_column_labeller(dims), max_clusters
    ).get("", QualityMetrics())


def score_centres(
    points: DataFrame, dims: Sequence[str], models: Sequence[np.ndarray]
) -> list[QualityMetrics]:
    """Score the nearest-centre labelling of each set of centres."""

    def assign_clusters(table: pa.Table) -> Iterator[tuple[str, Cells]]:
        vectors = columns_to_matrix(table, dims)
        weights = column(table, "weight")
        return (
            (str(i), Cells.of(vectors, weights, nearest(vectors, centres)[0]))
            for i, centres in enumerate(models)
        )

    scores = score_labellings(points, dims, assign_clusters, sum(map(len, models)))
    return [scores[str(i)] for i in range(len(models))]


def sampled_silhouette(
    members_df: DataFrame,
    dims: Sequence[str],
    keys: Sequence[str],
    size: int,
    seed: int,
) -> DataFrame:
    """Return one row with ``n_sampled`` and the exact mean ``silhouette`` within a random sample, excluding noise."""
    sample_df = checkpoint(
        sample_exact(
            drop_noise(members_df).select(*keys, "cluster", *dims), size, keys, seed
        )
    )
    scores_df = exact_silhouettes(sample_df, dims, keys)
    return scores_df.selectExpr(
        "count(*) AS n_sampled", "avg(silhouette_score) AS silhouette"
    )


def search_k(
    points: DataFrame, dims: Sequence[str], trials: Sequence[Trial], n_init: int = 10
) -> list[KMeansCandidate]:
    """Fit and score k-means for every trial, sharing all passes over the points."""
    fits = fit_kmeans(points, dims, trials, n_init)
    scores = score_centres(points, dims, [fit.centres for fit in fits])
    return [
        KMeansCandidate(*fields) for fields in zip(trials, fits, scores, strict=True)
    ]


def select_best_candidate(
    candidates: Sequence[KMeansCandidate], criterion: str
) -> KMeansCandidate:
    """Pick the highest 'silhouette' or 'composite' score; unscored fits rank last and ties go to the smallest k."""

    def sort_key(candidate: KMeansCandidate) -> tuple[float, int]:
        score = getattr(candidate.quality, criterion)
        return -np.inf if score is None else score, -candidate.trial.k

    return max(candidates, key=sort_key)


def _build_quality_metrics(
    clusters: Cells, silhouette_sums: np.ndarray, distance_sums: np.ndarray
) -> QualityMetrics:
    n = int(clusters.weight.sum())
    k = len(clusters.weight)
    if k < 2:
        return QualityMetrics(n, k)
    global_mean = np.average(clusters.mean, axis=0, weights=clusters.weight)
    between_ss = clusters.weight @ np.square(clusters.mean - global_mean).sum(axis=1)
    calinski_harabasz = _calinski_harabasz(
        n, k, between_ss, clusters.weight @ clusters.spread
    )
    scatter = distance_sums / clusters.weight
    davies_bouldin = _max_davies_bouldin_ratios(
        clusters.mean, scatter, clusters.mean, scatter
    ).mean()
    return QualityMetrics(
        n, k, float(silhouette_sums.sum() / n), calinski_harabasz, float(davies_bouldin)
    )


def _calinski_harabasz(n: int, k: int, between_ss: float, within_ss: float) -> float:
    return (
        float((between_ss / (k - 1)) / (within_ss / (n - k)))
        if within_ss > 0 and n > k
        else 1.0
    )


def _max_davies_bouldin_ratios(
    means: np.ndarray,
    scatter: np.ndarray,
    other_means: np.ndarray,
    other_scatter: np.ndarray,
) -> np.ndarray:
    """Return each cluster's maximum Davies-Bouldin ratio against the clusters centred at ``other_means``."""
    max_ratios = np.empty(len(means))
    for rows in iter_row_slices(len(means), other_means.size):
        distances = np.linalg.norm(means[rows, None] - other_means, axis=2)
        scatter_sums = scatter[rows, None] + other_scatter
        max_ratios[rows] = (
            scatter_sums
            / np.where(distances > _DISTANCE_EPSILON * scatter_sums, distances, np.inf)
        ).max(axis=1)
    return max_ratios


def _materialise_labellings(
    points: DataFrame, dims: Sequence[str], labeller: Labeller
) -> DataFrame:
    """Materialise one row per point and labelling, with the assigned cluster."""

    def label_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in chunks(batches):
            for name, cells in labeller(table):
                keys = {
                    "labelling": pa.repeat(name, len(cells.weight)),
                    "cluster": cells.cluster,
                }
                yield pa.record_batch(
                    keys
                    | {"weight": cells.weight}
                    | matrix_to_columns(dims, cells.mean)
                )

    schema = ", ".join(
        [
            "labelling string, cluster bigint, weight double",
            *(f"{dim} double" for dim in dims),
        ]
    )
    return stage(points.mapInArrow(label_batches, schema))


def _score_with_joins(points: DataFrame, dims: Sequence[str]) -> QualityMetrics:
    """Score one labelling without collecting per-cluster data to the driver."""
    estimator = StoredEstimator.fit(points, dims)
    stats_df = (
        estimator.with_scores(points)
        .groupBy("cluster")
        .agg(
            expr("sum(weight * silhouette_score) AS silhouettes"),
            expr("sum(weight * dist_mean) / sum(weight) AS scatter"),
            expr("sum(weight * dist_mean * dist_mean) AS squares"),
        )
    )
    clusters_df = stage(estimator.blocks.points.drop("cells").join(stats_df, "cluster"))
    agg_exprs = [
        "bigint(sum(weight))",
        "count(*)",
        "sum(silhouettes)",
        "sum(squares)",
        "max(scatter)",
    ]
    agg_exprs += [f"sum(weight * {dim}) / sum(weight)" for dim in dims]
    n, k, silhouette_sum, within_ss, max_scatter, *global_mean = clusters_df.selectExpr(
        *agg_exprs
    ).first()
    if k < 2:
        return QualityMetrics(n, k)

    def search_block(block: pa.Table, queries: pa.Table) -> dict[str, np.ndarray]:
        """Return each query's maximum ratio in the block, and the radius beyond which no cluster can exceed it."""
        scatter = column(queries, "scatter")
        max_ratios = _max_davies_bouldin_ratios(
            columns_to_matrix(queries, dims),
            scatter,
            columns_to_matrix(block, dims),
            column(block, "scatter"),
        )
        search_radius = np.divide(
            scatter + max_scatter,
            max_ratios,
            out=np.full(len(max_ratios), np.inf if max_scatter else 0.0),
            where=max_ratios > 0,
        )
        return {"distance": search_radius, "overlap": max_ratios}

    ratios_df = with_best_search_result(
        estimator.blocks.narrowed(clusters_df),
        clusters_df,
        search_block,
        "distance double, overlap double",
    )
    squared_dist_sql = " + ".join(
        f"pow({dim} - {to_sql_literal(mean)}, 2)"
        for dim, mean in zip(dims, global_mean)
    )
    between_ss, davies_bouldin = ratios_df.selectExpr(
        f"sum(weight * ({squared_dist_sql}))", "avg(best.overlap)"
    ).first()
    return QualityMetrics(
        n,
        k,
        silhouette_sum / n,
        _calinski_harabasz(n, k, between_ss, within_ss),
        davies_bouldin,
    )


def check_size_balance(
    assignments_df: DataFrame, by: str, dominant_percent: int = 90
) -> DataFrame:
    """Report each run's noise share, cluster size imbalance and whether a single cluster dominates."""
    non_noise_filter = f"FILTER (WHERE cluster != {NOISE_LABEL})"
    return (
        count_duplicates(assignments_df, [by, "cluster"])
        .groupBy(by)
        .agg(
            expr("sum(weight) AS n_customers"),
            expr(f"sum(if(cluster = {NOISE_LABEL}, weight, 0)) AS n_noise"),
            expr("int(count(*)) AS n_labels"),
            expr(f"int(count(*) {non_noise_filter}) AS n_clusters"),
            expr(
                f"min(struct(-weight AS rank, cluster, weight)) {non_noise_filter} AS largest"
            ),
            expr(f"min(struct(weight, cluster)) {non_noise_filter} AS smallest"),
        )
        .selectExpr(
            by,
            "n_customers",
            "n_noise",
            "n_noise / n_customers AS noise_share",
            "n_labels",
            "n_clusters",
            "largest.cluster AS largest_cluster",
            "largest.weight AS largest_size",
            "smallest.cluster AS smallest_cluster",
            "smallest.weight AS smallest_size",
            "largest.weight / smallest.weight AS size_ratio",
            f"coalesce(100 * largest.weight >= {dominant_percent} * n_customers, false) AS is_dominated",
        )
    )
