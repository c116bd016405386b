"""The fitted clustering model and stateless projections that compute distances to its centres."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from cohortwise.columns import NOISE_LABEL, get_dimension_columns
from cohortwise.functions.arrays import columns_to_matrix, matrix_to_columns, nearest
from cohortwise.functions.distances import argmin_expr, squared_distances_expr
from cohortwise.functions.spatial import distances, find_nearest_with_other_label
from cohortwise.functions.sql import to_sql_literal
from cohortwise.operators.density.model import DensityModel
from cohortwise.operators.labelled_points import LabelledPoints
from cohortwise.operators.recipes import Recipe
from cohortwise.operators.stored_centres import StoredCentres
from cohortwise.runtime import collect_if_small, create_local_dataframe

# Inline up to this many centres in SQL distance expressions; otherwise use a spatial search.
SQL_CENTRES = 500


@dataclass(frozen=True)
class Centres:
    """In-memory cluster centres: cluster IDs in ascending order, each with a row of ``positions``."""

    clusters: list[int]
    positions: np.ndarray

    @classmethod
    def numbered(cls, positions: np.ndarray) -> "Centres":
        """Create centres with zero-based cluster IDs in input order."""
        return cls(list(range(len(positions))), positions)

    @classmethod
    def of(cls, table: pa.Table, dims: Sequence[str]) -> "Centres":
        """Create centres from an Arrow table with ``cluster`` and coordinate columns."""
        table = table.sort_by("cluster")
        return cls(table["cluster"].to_pylist(), columns_to_matrix(table, dims))

    @property
    def dims(self) -> tuple[str, ...]:
        """The coordinate column names."""
        return get_dimension_columns(self.positions.shape[1])

    @property
    def count(self) -> int:
        """The number of centres."""
        return len(self.clusters)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the centres as a DataFrame with ``cluster`` and coordinate columns."""
        cluster_ids = pa.array(self.clusters, pa.int32())
        return spark.createDataFrame(
            pa.table(
                {"cluster": cluster_ids}
                | matrix_to_columns(self.dims, self.positions.astype(float))
            )
        )

    def cluster_at(self, index_expr: str) -> str:
        """Return a SQL expression for the cluster ID at a one-based index; null if the index is null."""
        return f"try_element_at({to_sql_literal(self.clusters)}, {index_expr})"

    def position_of(self, cluster: str) -> str:
        """Return a SQL expression for the one-based index of a cluster ID; null if it has no centre."""
        return f"nullif(int(array_position({to_sql_literal(self.clusters)}, {cluster})), 0)"


AnyCentres = Centres | StoredCentres


def centres_of(centres_df: DataFrame, dims: Sequence[str]) -> AnyCentres:
    """Load centres from materialised ``cluster`` and coordinate columns, keeping them distributed if too large to collect."""
    collected = collect_if_small(centres_df)
    return (
        StoredCentres(centres_df, dims, centres_df.count())
        if collected is None
        else Centres.of(collected, dims)
    )


def can_inline_centres(centres: AnyCentres) -> bool:
    """Return whether the centres are in memory and few enough to inline as SQL literals."""
    return isinstance(centres, Centres) and centres.count <= SQL_CENTRES


@dataclass(frozen=True)
class Landmarks:
    """Labelled reference points for nearest-neighbour cluster assignment."""

    positions: np.ndarray
    clusters: np.ndarray

    def label(self, vectors: DataFrame) -> DataFrame:
        """Set ``cluster`` from the nearest landmark in a batch or streaming DataFrame."""

        @arrow_udf("int")
        def assign_cluster(*coordinates: pa.Array) -> pa.Array:
            return pa.array(
                self.clusters[nearest(np.column_stack(coordinates), self.positions)[0]],
                pa.int32(),
            )

        return vectors.withColumn(
            "cluster", assign_cluster(*get_dimension_columns(self.positions.shape[1]))
        )


@dataclass(frozen=True)
class Model:
    """A fitted model that assigns customers to clusters consistently with the training run.

    K-means needs only its centres. Ward and density models assign clusters with a separate ``rule``; their centres
    are the cluster means, retained for computing distances.
    """

    recipe: Recipe
    centres: AnyCentres
    rule: Landmarks | LabelledPoints | None = None

    @property
    def feature_names(self) -> list[str]:
        """The names of the model's raw input columns."""
        return [feature.name for feature in self.recipe.features]

    @property
    def takes_streams(self) -> bool:
        """Whether scoring supports streaming, which requires a projection with no joins to model tables."""
        return isinstance(self.centres, Centres) and not isinstance(
            self.rule, LabelledPoints
        )

    def clusters(self, spark: SparkSession) -> DataFrame:
        """Return every ``cluster`` label the model can assign."""
        noise_df = create_local_dataframe(
            spark,
            [(NOISE_LABEL,)] if isinstance(self.rule, DensityModel) else [],
            "cluster int",
        )
        return self.centres.table(spark).select("cluster").union(noise_df)

    def label(self, customers_df: DataFrame) -> DataFrame:
        """Add the feature vector columns and the assigned ``cluster``."""
        vectors = self.recipe.apply(customers_df)
        return (
            self.rule.label(vectors)
            if self.rule
            else with_nearest_centre(vectors, self.centres)
        )

    def score(self, customers_df: DataFrame) -> DataFrame:
        """Apply :meth:`label` and include the :func:`with_center_distances` columns, null for clusters with no centre."""
        labelled_df = self.label(customers_df)
        return (
            with_center_distances(labelled_df, self.centres)
            if self.rule
            else labelled_df
        )


def with_nearest_centre(vectors: DataFrame, centres: Centres) -> DataFrame:
    """Set ``cluster`` from the nearest centre, breaking ties by lowest ID, and add distances to the nearest two."""
    distances_df = _with_squared_distances(vectors.drop("cluster"), centres)
    nearest_cluster_expr = centres.cluster_at(argmin_expr("_squares"))
    return _with_assigned_and_other_distances(
        distances_df.selectExpr("*", f"coalesce({nearest_cluster_expr}, 0) AS cluster"),
        centres,
    )


def with_center_distances(labelled_df: DataFrame, centres: AnyCentres) -> DataFrame:
    """Compute each row's distance to the centre of its assigned ``cluster``, even if another centre is nearer.

    Adds ``dist_assigned``, ``nearest_other_cluster``, ``dist_nearest_other`` and ``gap_euclid``, breaking ties by
    lowest cluster ID. All are null if the assigned cluster has no centre.
    """
    if can_inline_centres(centres):
        return _with_assigned_and_other_distances(
            _with_squared_distances(labelled_df, centres), centres
        )
    if isinstance(centres, Centres):
        return _with_spatial_search_distances(labelled_df, centres)
    return centres.with_distances(labelled_df)


def with_labellings(
    vectors: DataFrame, centres_by_model: Mapping[str, np.ndarray]
) -> DataFrame:
    """Add one column per model with the zero-based index of the nearest centre.

    Uses an Arrow UDF because the expressions for many models would be too large for a single codegen method.
    """

    @arrow_udf(", ".join(f"{name} int" for name in centres_by_model))
    def assign_labels(*coordinates: pa.Array) -> pa.Array:
        points = np.column_stack(coordinates)
        labels = [
            nearest(points, centres)[0].astype(np.int32)
            for centres in centres_by_model.values()
        ]
        return pa.StructArray.from_arrays(labels, list(centres_by_model))

    dims = get_dimension_columns(next(iter(centres_by_model.values())).shape[1])
    return (
        vectors.withColumn("_labels", assign_labels(*dims))
        .select("*", "_labels.*")
        .drop("_labels")
    )


def near_boundary(ratio: float = 1.5) -> str:
    """Return a SQL predicate for rows whose nearest other centre is less than ``ratio`` times as far as the assigned one."""
    return f"dist_nearest_other < {to_sql_literal(ratio)} * dist_assigned"


def _with_squared_distances(vectors: DataFrame, centres: Centres) -> DataFrame:
    return vectors.selectExpr(
        "*", f"{squared_distances_expr(centres.dims, centres.positions)} AS _squares"
    )


def _with_spatial_search_distances(
    labelled_df: DataFrame, centres: Centres
) -> DataFrame:
    """Broadcast the centres and find each row's nearest other centre with a spatial search."""
    broadcast_centres = labelled_df.sparkSession.sparkContext.broadcast(
        (np.array(centres.clusters, np.int32), centres.positions)
    )
    field_names = [
        "dist_assigned",
        "nearest_other_cluster",
        "dist_nearest_other",
        "gap_euclid",
    ]

    @arrow_udf(
        "dist_assigned double, nearest_other_cluster int, dist_nearest_other double, gap_euclid double"
    )
    def compute_distances(cluster: pa.Array, *coordinates: pa.Array) -> pa.Array:
        (cluster_ids, positions), points = broadcast_centres.value, np.column_stack(
            coordinates
        )
        assigned_idx = np.minimum(
            np.searchsorted(cluster_ids, cluster), len(cluster_ids) - 1
        )
        other_idx, other_dist = find_nearest_with_other_label(
            points,
            np.asarray(cluster),
            np.full(len(assigned_idx), np.inf),
            positions,
            cluster_ids,
        )
        assigned_dist = distances(points.T, positions[assigned_idx].T)
        has_no_centre = pa.array(cluster_ids[assigned_idx] != np.asarray(cluster))
        return pa.StructArray.from_arrays(
            [
                assigned_dist,
                cluster_ids[other_idx],
                other_dist,
                other_dist - assigned_dist,
            ],
            field_names,
            mask=has_no_centre,
        )

    return (
        labelled_df.withColumn("_found", compute_distances("cluster", *centres.dims))
        .select("*", "_found.*")
        .drop("_found")
    )


def _with_assigned_and_other_distances(
    distances_df: DataFrame, centres: Centres
) -> DataFrame:
    assigned_idx = centres.position_of("cluster")
    prefix_expr = f"slice(_squares, 1, {assigned_idx} - 1)"
    suffix_expr = f"slice(_squares, {assigned_idx} + 1, {len(centres.clusters)})"
    return (
        distances_df.selectExpr(
            "*",
            f"sqrt(try_element_at(_squares, {assigned_idx})) AS dist_assigned",
            f"concat({prefix_expr}, array(double(NULL)), {suffix_expr}) AS _others",
        )
        .selectExpr(
            "*",
            f"{centres.cluster_at(argmin_expr('_others'))} AS nearest_other_cluster",
            "sqrt(array_min(_others)) AS dist_nearest_other",
            "sqrt(array_min(_others)) - dist_assigned AS gap_euclid",
        )
        .drop("_squares", "_others")
    )
