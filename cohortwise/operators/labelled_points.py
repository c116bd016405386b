"""A nearest-neighbour model of the clustered vectors. It is as large as the input, so it stays a DataFrame."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortwise.functions.arrays import column, columns_to_matrix
from cohortwise.functions.spatial import find_nearest_point
from cohortwise.operators.joins import join_skewed
from cohortwise.operators.neighbours import (
    Blocks,
    kth_neighbour_distances,
    partition_into_blocks,
)
from cohortwise.operators.points import count_duplicates
from cohortwise.operators.search import with_pooled_knn_result
from cohortwise.runtime import stage


@dataclass(frozen=True)
class LabelledPoints:
    """The distinct vectors that were clustered, each with its ``weight`` and ``cluster``."""

    points: DataFrame
    dims: Sequence[str]

    def label(self, vectors: DataFrame) -> DataFrame:
        """Assign each row the ``cluster`` of its nearest clustered vector, and add the ``neighbour_distance`` to it."""
        distinct_df = stage(count_duplicates(vectors, self.dims))
        labels = self.neighbours(distinct_df).select(
            *self.dims, "cluster", "neighbour_distance"
        )
        unlabelled = vectors.drop("cluster", "neighbour_distance")
        return join_skewed(
            unlabelled, labels, self.dims, sizes=distinct_df, is_stored=True
        )

    def neighbours(self, distinct_df: DataFrame, rank: int | None = None) -> DataFrame:
        """Add the nearest point's attributes and ``neighbour_distance`` to materialised, distinct vectors.

        If ``rank`` is given, a vector that is not in the model also gets the ``rank_distance`` to its rank-th nearest
        clustered customer. It is null if there are fewer than ``rank`` customers.
        """
        dims = self.dims
        attr_schema = self.points.drop(*self.dims).schema.toNullable()

        def search_block(block: pa.Table, query_table: pa.Table) -> dict:
            queries = columns_to_matrix(query_table, dims)
            points = columns_to_matrix(block, dims)
            indices, distance = find_nearest_point(queries, points)
            attrs = block.select(attr_schema.names).take(indices)
            result = {"distance": distance, "neighbour_distance": distance} | dict(
                zip(attr_schema.names, attrs.columns)
            )
            if rank is None:
                return result
            radius = np.zeros(len(query_table))
            is_new = distance > 0

            # Use rank - 1 because an unseen vector has no self-match to exclude.
            [radius[is_new]] = kth_neighbour_distances(
                queries[is_new], points, column(block, "weight"), [rank - 1]
            )
            return result | {
                "distance": radius,
                "rank_distance": pa.array(radius, mask=~is_new | np.isinf(radius)),
            }

        schema = f"neighbour_distance double, {attr_schema.toDDL()}" + (
            ", rank_distance double" if rank else ""
        )
        return with_pooled_knn_result(
            self._blocks, distinct_df.select(*dims), rank or 1, search_block, schema
        )

    @cached_property
    def _blocks(self) -> Blocks:
        return partition_into_blocks(self.points, self.dims, neighbours=1)
