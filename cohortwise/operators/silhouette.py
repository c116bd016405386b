"""Euclidean silhouette scores: how much closer a customer is to its own cluster than to the nearest other one.

MLlib's evaluator uses squared distances and gives different results. The true score needs the mean
distance from every customer to every cluster. These are estimated from a fixed-size summary built
from all members of each cluster, so the cost is linear in the number of customers.

With few clusters, the summaries are sent to every task. Otherwise they stay in a DataFrame, partitioned into
spatial blocks, and each customer is compared with the blocks that may contain its nearest other cluster.
Both strategies give the same scores.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, expr, struct

from cohortwise import runtime
from cohortwise.functions.arrays import (
    column,
    groups,
    columns_to_matrix,
    iter_squared_distances,
    iter_row_slices,
)
from cohortwise.functions.sql import quote_identifier
from cohortwise.operators.neighbours import Blocks, partition_into_blocks
from cohortwise.operators.search import with_best_search_result
from cohortwise.operators.summary import (
    Cells,
    Labeller,
    reduce_cells,
    collect_cluster_summaries,
    build_summary_table,
)

CELLS_PER_CLUSTER = 256

# Approximate number of clusters per block of stored summaries.
BLOCK_CLUSTERS = 500


def can_collect_summaries(clusters: int) -> bool:
    """Return whether the summaries of this many clusters are small enough to send to every task."""
    return clusters * CELLS_PER_CLUSTER <= runtime.MODEL_ROWS


def make_column_labeller(dims: Sequence[str]) -> Labeller:
    """Create a labeller that reads the ``labelling``, ``cluster`` and ``weight`` columns."""

    def labeller(table: pa.Table) -> Iterator[tuple[str, Cells]]:
        cells = Cells.of(
            columns_to_matrix(table, dims),
            column(table, "weight"),
            column(table, "cluster"),
        )
        return (
            (name, cells.take(rows))
            for name, rows in _group_rows_by_labelling(
                table["labelling"].combine_chunks()
            )
        )

    return labeller


def _group_rows_by_labelling(names: pa.Array) -> Iterator[tuple[str, np.ndarray]]:
    encoded = names.dictionary_encode()
    return (
        (encoded.dictionary[code].as_py(), rows)
        for code, rows in groups(encoded.indices.to_numpy())
    )


class SilhouetteEstimator:
    """Estimates silhouette scores from the summary of one labelling.

    The mean distance to a cell at distance r with spread s is sqrt(r^2 + s (d - 1) / d) to second
    order: of the d dimensions in which its points vary, all but one increase the distance.
    """

    def __init__(self, summary: Cells) -> None:
        self.clusters = reduce_cells(summary, 1)
        spread_offsets = np.sqrt(summary.spread * (1 - 1 / summary.mean.shape[1]))
        augmented_means = np.column_stack([summary.mean, spread_offsets])
        self._cells = [
            (augmented_means[rows], summary.weight[rows])
            for _, rows in groups(summary.cluster)
        ]

    def scores(self, points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
        """Return the scores of summarised points: 0 in a singleton cluster, NaN if there is only one cluster."""
        if len(self._cells) < 2:
            return np.full(len(points), np.nan)
        intra_dist, inter_dist = self.mean_distances(points, clusters)
        max_dist = np.maximum(intra_dist, inter_dist)
        return np.divide(
            inter_dist - intra_dist,
            max_dist,
            out=np.zeros(len(points)),
            where=max_dist > 0,
        )

    def mean_distances(self, points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
        """Return each point's mean intra-cluster distance and mean distance to the nearest other cluster.

        The first is NaN if the summary has no other member of its cluster; the second is inf if it has no other cluster.
        """
        distances = np.tile([[np.nan], [np.inf]], len(points))
        for rows in iter_row_slices(len(points), len(self._cells), cells=1 << 24):
            padded, (intra_dist, inter_dist) = (
                np.pad(points[rows], ((0, 0), (0, 1))),
                distances[:, rows],
            )
            is_member = self.clusters.cluster[:, None] == clusters[rows]
            per_cluster = zip(
                is_member,
                self._rivals(points[rows], is_member),
                self.clusters.weight,
                self._cells,
            )
            for members, is_candidate, size, (cells, weight) in per_cluster:
                members = np.flatnonzero(members & (size > 1))
                others = np.flatnonzero(is_candidate)
                intra_dist[members] = distance_sums(padded[members], cells, weight) / (
                    size - 1
                )
                inter_dist[others] = np.minimum(
                    inter_dist[others],
                    distance_sums(padded[others], cells, weight) / size,
                )
        return distances

    def _rivals(self, points: np.ndarray, is_member: np.ndarray) -> np.ndarray:
        """Return a mask, per cluster, of the points for which it may be the nearest other cluster.

        The mean distance to a cluster lies between r and sqrt(r^2 + s), which prunes most candidates.
        """
        means = self.clusters.mean
        is_candidate = np.empty_like(is_member)
        for rows, sq_distances in iter_squared_distances(
            points, means, np.median(means, axis=0)
        ):
            sq_distances[is_member[:, rows].T] = np.inf
            is_candidate[:, rows] = (
                sq_distances
                <= (sq_distances + self.clusters.spread).min(axis=1, keepdims=True)
            ).T
        return is_candidate & ~is_member


@dataclass(frozen=True)
class StoredEstimator:
    """A block-partitioned summary of one labelling, with one row of ``weight``, mean and ``cells`` per cluster."""

    blocks: Blocks

    @classmethod
    def fit(cls, points: DataFrame, dims: Sequence[str]) -> "StoredEstimator":
        """Summarise materialised points that have the columns required by :func:`make_column_labeller`."""
        cells = build_summary_table(
            points, dims, make_column_labeller(dims), CELLS_PER_CLUSTER
        )
        clusters = cells.groupBy("cluster").agg(
            F.sum("weight").alias("weight"),
            *(expr(f"sum(weight * {dim}) / sum(weight) AS {dim}") for dim in dims),
            collect_list(struct("cluster", "weight", "spread", *dims)).alias("cells"),
        )
        return cls(
            partition_into_blocks(
                runtime.stage(clusters), dims, neighbours=1, size=BLOCK_CLUSTERS
            )
        )

    def with_scores(self, members: DataFrame) -> DataFrame:
        """Add each member's ``silhouette_score`` and ``dist_mean``, its distance to its cluster's mean."""
        dims = self.blocks.dims

        def search_block(block: pa.Table, queries: pa.Table) -> dict[str, np.ndarray]:
            cells = pa.Table.from_struct_array(
                block["cells"].combine_chunks().flatten()
            )
            estimator = SilhouetteEstimator(Cells.read(cells, dims))
            points = columns_to_matrix(queries, dims)
            intra_dist, inter_dist = estimator.mean_distances(
                points, column(queries, "cluster")
            )
            cluster_indices = np.searchsorted(
                estimator.clusters.cluster, column(queries, "cluster")
            )
            offsets = points - estimator.clusters.mean.take(
                cluster_indices, axis=0, mode="clip"
            )
            return {
                "distance": inter_dist,
                "inside": intra_dist,
                "to_mean": np.linalg.norm(offsets, axis=1),
            }

        block_lookup = runtime.broadcast_if_small(
            self.blocks.points.select("cluster", "block")
        )
        schema = "distance double, inside double, to_mean double"
        score_sql = """CASE WHEN best.distance = double('inf') THEN NULL WHEN isnan(home.inside) THEN 0D
            ELSE coalesce(try_divide(best.distance - home.inside, greatest(best.distance, home.inside)), 0D) END"""
        return with_best_search_result(
            self.blocks, members.join(block_lookup, "cluster"), search_block, schema
        ).selectExpr(
            *map(quote_identifier, members.columns),
            f"{score_sql} AS silhouette_score",
            "home.to_mean AS dist_mean",
        )


Estimators = dict[str, SilhouetteEstimator] | dict[str, StoredEstimator]


def distance_sums(
    points: np.ndarray, targets: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Return the weighted sum of each point's Euclidean distances to the targets."""
    sums = np.empty(len(points))
    if len(points):
        for rows, sq_distances in iter_squared_distances(
            points, targets, np.median(targets, axis=0)
        ):
            sums[rows] = np.sqrt(sq_distances, out=sq_distances) @ weight
    return sums


def fit_estimators(
    members: DataFrame,
    dims: Sequence[str],
    by: str | None = None,
    clusters: int | None = None,
) -> Estimators:
    """Fit one silhouette estimator for each value of ``by`` in a materialised DataFrame.

    ``clusters`` is an upper bound on the total number of clusters, and is computed if omitted.
    """
    points = members.selectExpr(
        f"{labelling_name_sql(by)} AS labelling", "cluster", "1L AS weight", *dims
    )
    if clusters is None:
        clusters = points.select("labelling", "cluster").distinct().count()
    if not can_collect_summaries(clusters):
        return {
            name: StoredEstimator.fit(subset, dims)
            for name, subset in split_by_labelling(points).items()
        }
    summaries = collect_cluster_summaries(
        points, dims, make_column_labeller(dims), CELLS_PER_CLUSTER
    )
    return {name: SilhouetteEstimator(summary) for name, summary in summaries.items()}


def with_silhouette(
    members: DataFrame,
    dims: Sequence[str],
    estimators: Estimators,
    by: str | None = None,
) -> DataFrame:
    """Add each member's estimated ``silhouette_score``, or null if there is only one non-empty cluster."""
    if any(isinstance(estimator, StoredEstimator) for estimator in estimators.values()):
        scored_dfs = (
            estimator.with_scores(members.where(expr(labelling_name_sql(by)) == name))
            for name, estimator in estimators.items()
        )
        return reduce(DataFrame.union, scored_dfs).drop("dist_mean")

    @arrow_udf("double")
    def silhouette(
        labelling: pa.Array, cluster: pa.Array, *coordinates: pa.Array
    ) -> pa.Array:
        points = np.column_stack(coordinates)
        clusters = cluster.to_numpy()
        scores = np.empty(len(points))
        for name, rows in _group_rows_by_labelling(labelling):
            scores[rows] = estimators[name].scores(points[rows], clusters[rows])
        return pa.array(scores, from_pandas=True)

    # Marked non-deterministic only so that a filter on the score does not evaluate the UDF twice.
    score = silhouette.asNondeterministic()(
        expr(labelling_name_sql(by)), "cluster", *dims
    )
    return members.withColumn("silhouette_score", score)


def split_by_labelling(points: DataFrame) -> dict[str, DataFrame]:
    """Split a materialised DataFrame by its ``labelling`` column."""
    names = runtime.collect_bounded(
        points.select("labelling").distinct(), "labellings"
    )["labelling"].to_pylist()
    return {name: points.where(col("labelling") == name) for name in names}


def labelling_name_sql(by: str | None) -> str:
    """Return a SQL expression for the name of the labelling that a row belongs to."""
    return f"string({quote_identifier(by)})" if by else "''"
