"""Fixed-point k-means on embeddings, deterministic across partitionings and machines.

The quantised vectors are materialised once, together with their distances to fixed pivots. Each iteration scans that
table once, and ``pivots`` prunes candidate centroids using Ptolemy's inequality. Tasks emit one partial sum per
centroid, so vectors are never shuffled and skewed cluster sizes are not a problem.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, try_sum

from cohortwise.llm.batches import build_list_array
from cohortwise.llm.documents import repartition_if_small
from cohortwise.llm.pivots import NearestCentroids, Pivots
from cohortwise.runtime import create_local_dataframe, stage

# Limit on the total number of centroid components, because the centroids are sent to every task.
MAX_COMPONENTS = 1 << 24

_ASSIGNMENT_SCHEMA = "vec_id bigint, cluster int, distance bigint"


@dataclass(frozen=True)
class CentroidClusters:
    """K-means result: integer ``centroids`` and each vector's ``vec_id``, ``cluster`` and squared ``distance``."""

    centroids: np.ndarray
    assignments: DataFrame

    def summary(self) -> DataFrame:
        """Return ``centroid``, ``n_vectors`` and ``inertia`` for every ``cluster``, including empty ones.

        Inertia is the sum of squared distances, and is null if it overflows 64 bits.
        """
        spark = self.assignments.sparkSession
        centroid_rows = enumerate(self.centroids.tolist())
        totals = self.assignments.groupBy("cluster").agg(
            count("*").alias("n"), try_sum("distance").alias("total")
        )
        return (
            create_local_dataframe(
                spark, centroid_rows, "cluster int, centroid array<bigint>"
            )
            .join(totals, "cluster", "left")
            .selectExpr(
                "cluster",
                "centroid",
                "coalesce(n, 0) AS n_vectors",
                "if(n IS NULL, 0, total) AS inertia",
            )
        )


def cluster_embeddings(
    embeddings: DataFrame,
    n_clusters: int = 8,
    n_rounds: int = 10,
    dimensions: int = 64,
    scale: int = 1024,
    n_pivots: int = 8,
    seed: int = 3,
) -> CentroidClusters:
    """Run k-means on (``vec_id``, ``embedding``) rows after quantising each component x to floor(``scale`` * x).

    Vectors that are null, do not match ``dimensions`` or contain a null or non-finite component are dropped. An error
    is raised if a component is large enough for a squared distance to overflow 64 bits. Rows are not deduplicated.

    Centroids are initialised to the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, null ids last. With
    fewer than ``n_clusters`` vectors, there are fewer clusters. The first ``n_pivots`` vectors in that order are the
    pivots. Each iteration assigns every vector to its nearest centroid, breaking ties by lowest cluster index, and
    updates each non-empty cluster's centroid to its mean, rounded down. A final pass computes the assignments.
    """
    if min(n_clusters, dimensions, scale, n_pivots) < 1 or n_rounds < 0:
        raise ValueError(
            "Clusters, dimensions, scale and pivots must be positive, and rounds not negative"
        )
    if max(n_clusters, n_pivots) * dimensions > MAX_COMPONENTS:
        raise ValueError(
            f"The centroids may have at most {MAX_COMPONENTS:,} components in all"
        )
    vectors = _quantise_embeddings(embeddings, dimensions, scale)
    hash_order = expr(f"sha2(concat('{seed}:', vec_id), 256)").asc_nulls_last()
    sample = [
        row.vector
        for row in vectors.orderBy(hash_order, "vector")
        .limit(max(n_clusters, n_pivots))
        .collect()
    ]
    initial_vectors = np.array(sample, np.int64).reshape(-1, dimensions)
    if not sample:
        return CentroidClusters(
            initial_vectors,
            create_local_dataframe(embeddings.sparkSession, [], _ASSIGNMENT_SCHEMA),
        )

    pivots, centroids = (
        Pivots.paired(initial_vectors[:n_pivots]),
        initial_vectors[:n_clusters],
    )
    staged_vectors = stage(_with_pivot_distances(vectors, pivots))
    for _ in range(n_rounds):
        previous_centroids, centroids = centroids, _update_centroids(
            staged_vectors, pivots, centroids
        )
        if np.array_equal(previous_centroids, centroids):
            break

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, nearest in _assign_batches(batches, pivots, centroids):
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "cluster": nearest.cluster,
                    "distance": nearest.distance,
                }
            )

    return CentroidClusters(
        centroids, stage(staged_vectors.mapInArrow(assign_clusters, _ASSIGNMENT_SCHEMA))
    )


def _quantise_embeddings(
    embeddings: DataFrame, dimensions: int, scale: int
) -> DataFrame:
    max_magnitude = math.isqrt((2**63 - 1) // dimensions) // 2 - 1
    overflow_error = f"raise_error('A component times {scale} exceeds {max_magnitude}; choose a smaller scale')"
    quantise_expr = f"if(abs({scale}D * x) <= {max_magnitude}, int(floor({scale}D * x)), {overflow_error})"
    is_valid = f"size(embedding) = {dimensions} AND forall(embedding, x -> abs(x) < double('inf'))"
    valid_rows = repartition_if_small(embeddings.select("vec_id", "embedding")).filter(
        is_valid
    )
    return valid_rows.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> {quantise_expr}) AS vector",
    )


def _with_pivot_distances(vectors: DataFrame, pivots: Pivots) -> DataFrame:
    def append_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            distances = pivots.distances(_lists_to_matrix(batch["vector"]))
            offsets = len(pivots.points) * np.arange(len(batch) + 1)
            yield batch.append_column(
                "cached", build_list_array(distances.ravel(), offsets)
            )

    return vectors.mapInArrow(
        append_distances, "vec_id bigint, vector array<int>, cached array<float>"
    )


def _update_centroids(
    staged_vectors: DataFrame, pivots: Pivots, centroids: np.ndarray
) -> np.ndarray:
    """Run one k-means iteration. Per-cluster sums, with the count as the last element, are exact at any table size."""
    width = centroids.shape[1] + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), width), np.int64)
        for _, vectors, nearest in _assign_batches(batches, pivots, centroids):
            np.add.at(
                sums,
                nearest.cluster,
                np.column_stack([vectors, np.ones(len(vectors), np.int64)]),
            )
        non_empty = np.flatnonzero(sums[:, -1])
        offsets = width * np.arange(len(non_empty) + 1)
        yield pa.record_batch(
            {
                "cluster": non_empty,
                "sums": build_list_array(sums[non_empty].ravel(), offsets),
            }
        )

    means = (
        staged_vectors.drop("vec_id")
        .mapInArrow(compute_partial_sums, "cluster bigint, sums array<bigint>")
        .selectExpr(
            "cluster",
            f"sums[{width - 1}] AS n",
            f"posexplode(slice(sums, 1, {width - 1})) AS (axis, part)",
        )
        .groupBy("cluster", "axis")
        .agg(expr("sum(cast(part AS decimal(20, 0))) AS total"), F.sum("n").alias("n"))
        .selectExpr("cluster", "axis", "(total - pmod(total, n)) DIV n AS mean")
        .toArrow()
    )
    new_centroids = centroids.copy()
    new_centroids[means["cluster"].to_numpy(), means["axis"].to_numpy()] = means[
        "mean"
    ].to_numpy()
    return new_centroids


def _assign_batches(
    batches: Iterator[pa.RecordBatch], pivots: Pivots, centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, NearestCentroids]]:
    for batch in filter(len, batches):
        vectors = _lists_to_matrix(batch["vector"])
        yield batch, vectors, pivots.nearest(
            vectors, _lists_to_matrix(batch["cached"]), centroids
        )


def _lists_to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)
