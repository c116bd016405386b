"""Predict cluster labels (or noise) and membership strengths for new rows from a fitted density-based clustering."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest

from cohortwise.columns import NOISE_LABEL
from cohortwise.operators.joins import join_skewed
from cohortwise.operators.labelled_points import LabelledPoints
from cohortwise.operators.points import count_duplicates
from cohortwise.runtime import stage


@dataclass(frozen=True)
class DensityModel(LabelledPoints):
    """The points of a :class:`~cohortwise.operators.density.DensityFit`, noise included, and its ``min_samples``."""

    min_samples: int

    def neighbours(
        self, distinct_vectors: DataFrame, rank: int | None = None
    ) -> DataFrame:
        """Assign each vector its nearest neighbour's cluster, or noise if beyond that neighbour's core distance."""
        cluster_expr = expr(f"if(neighbour_distance <= core, cluster, {NOISE_LABEL})")
        return (
            super()
            .neighbours(distinct_vectors, rank)
            .withColumn("cluster", cluster_expr)
        )

    def with_strength(self, vectors: DataFrame) -> DataFrame:
        """Label rows as in :meth:`label`, also adding ``join_distance`` and a membership ``strength`` from 0 to 1.

        A new row's join distance is the larger of its neighbour's join distance and its own core distance. Strength is
        0 for noise, 1 if ``join_distance <= cluster_end``, and ``cluster_end / join_distance`` otherwise.
        """
        distinct_vectors = stage(count_duplicates(vectors, self.dims))
        neighbours = self.neighbours(distinct_vectors, self.min_samples)
        with_join_distance = neighbours.withColumn(
            "join_distance", greatest("join_distance", "rank_distance")
        )
        strength_expr = f"""CASE WHEN cluster = {NOISE_LABEL} THEN 0D WHEN join_distance <= cluster_end THEN 1D
            ELSE cluster_end / join_distance END AS strength"""
        output_cols = ["cluster", "neighbour_distance", "join_distance"]
        predictions = with_join_distance.selectExpr(
            *self.dims, *output_cols, strength_expr
        )
        return join_skewed(
            vectors.drop(*output_cols, "strength"),
            predictions,
            self.dims,
            sizes=distinct_vectors,
            is_stored=True,
        )
