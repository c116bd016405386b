"""Distance diagnostics and dashboard datasets for a saved run. The clustering model is not refitted."""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortwise.columns import CATEGORICAL_COLUMNS, CUSTOMER_ID, FEATURES, CLTV_COLUMN
from cohortwise.functions.sql import is_in, to_sql_literal, percent
from cohortwise.operators import confidence, tsne
from cohortwise.operators.joins import join_skewed, with_cluster_stats
from cohortwise.operators.linear import Projection, fit_pca
from cohortwise.operators.points import deduplicate_points
from cohortwise.operators.profiles import with_cluster_names
from cohortwise.operators.quantiles import quantiles
from cohortwise.operators.review import rank_marginal_members
from cohortwise.operators.rows import missing_as_null, resolve_columns
from cohortwise.operators.scoring import can_inline_centres, with_center_distances
from cohortwise.operators.silhouette import Estimators, fit_estimators, with_silhouette
from cohortwise.runtime import (
    broadcast_if_small,
    checkpoint,
    run_concurrently,
    spread,
    stage,
)
from cohortwise.sources.models import IncompleteModelError
from cohortwise.sources.output import OutputFolder, to_single_sorted_partition
from cohortwise.sources.runs import SavedRun

BUSINESS_COLUMNS = (*CATEGORICAL_COLUMNS, *FEATURES, "current_gwp", "total_score")
MEASURES = (
    "pca_x",
    "pca_y",
    "dist_assigned",
    "dist_nearest_other",
    "nearest_other_cluster",
    "silhouette_score",
    "rnd_assigned",
    "rnd_nearest_other",
    "margin_r",
    "mahalanobis_first",
    "mahalanobis_second",
    "gap_euclid",
    "gap_mahal",
    "confidence_prob",
    "alt_label_from_prob",
    "is_marginal",
)

# Dashboard column names for the six feature means.
_FEATURE_MEANS = (
    "mean_cltv",
    "mean_fap",
    "mean_future_lv",
    "mean_tenure",
    "mean_cross_sell",
    "mean_claims",
)


class Diagnostics:
    """Diagnostic metrics for the members of a saved run, computed against its model.

    Members are the exported customers whose saved cluster has a centre; the requested ``columns``
    are passed through from the export. Per-cluster statistics are computed lazily, so a report
    computes only the ones it uses.
    """

    def __init__(
        self, export: DataFrame, run: SavedRun, columns: Sequence[str] = ()
    ) -> None:
        if not run.model or run.model.centres.count < 2:
            raise IncompleteModelError(
                "Diagnostics need a saved model with at least two centres"
            )
        resolve_columns(
            export, [run.id_col, *run.model.feature_names, *columns], strict=True
        )
        self.centres = run.model.centres
        self.dims = run.model.recipe.dims
        self._names = run.names
        vectors = run.model.recipe.apply(self._with_a_centre(run.members(export)))
        self.members = missing_as_null(
            vectors.select(CUSTOMER_ID, "cluster", *columns, *self.dims), columns
        )

    @cached_property
    def measured(self) -> DataFrame:
        """Materialised members with distances to their assigned centre and the nearest other centre."""
        return stage(with_center_distances(self.members, self.centres))

    @cached_property
    def dispersion(self) -> DataFrame:
        """Centre coordinates, member count and variances per cluster."""
        return confidence.compute_cluster_dispersion(self.measured, self.centres)

    @cached_property
    def radii(self) -> DataFrame:
        """Median member-to-centre distance per cluster."""
        return confidence.compute_cluster_radii(self.measured, self.centres)

    @cached_property
    def thresholds(self) -> DataFrame:
        """Confidence threshold per cluster."""
        return confidence.compute_confidence_thresholds(self.assigned, self.centres)

    @cached_property
    def assigned(self) -> DataFrame:
        """Members with distances and soft assignments, materialised if the centres cannot be inlined."""
        assigned = confidence.with_soft_assignment(
            self.measured, self.centres, self.dispersion
        )
        return assigned if can_inline_centres(self.centres) else stage(assigned)

    @cached_property
    def plane(self) -> Projection:
        """PCA projection onto the members' first two principal components."""
        return fit_pca(
            self.measured.selectExpr(*self.dims, "1L AS weight"), self.dims, 2
        )

    @cached_property
    def estimators(self) -> Estimators:
        """Cluster summaries used to estimate silhouette scores."""
        return fit_estimators(self.measured, self.dims, clusters=self.centres.count)

    def prepare(self, *property_names: str) -> "Diagnostics":
        """Evaluate the named cached properties concurrently and return ``self``."""
        run_concurrently(
            self.measured.sparkSession,
            *(partial(getattr, self, name) for name in property_names),
        )
        return self

    def with_margins(self, df: DataFrame) -> DataFrame:
        """Add the radius-normalised distances and ``margin_r``."""
        return confidence.with_radius_margins(df, self.radii)

    def with_silhouette(self, df: DataFrame) -> DataFrame:
        """Add the estimated ``silhouette_score``."""
        return with_silhouette(spread(df), self.dims, self.estimators)

    def with_map(self, df: DataFrame) -> DataFrame:
        """Add the 2D PCA coordinates ``pca_x`` and ``pca_y``."""
        x_expr, y_expr = self.plane.expressions(self.dims)
        return df.selectExpr("*", f"{x_expr} AS pca_x", f"{y_expr} AS pca_y")

    def confident(self) -> DataFrame:
        """Return the members with all distances, margins and probabilities."""
        return self.prepare("radii", "assigned").with_margins(self.assigned)

    def flagged(self) -> DataFrame:
        """Return the result of :meth:`confident` with ``silhouette_score`` and ``is_marginal`` added."""
        self.prepare("radii", "thresholds", "estimators")
        return confidence.with_marginal_flag(
            self.with_silhouette(self.confident()), self.thresholds
        )

    def neighbourhood_map(self) -> DataFrame:
        """Return each member's t-SNE coordinates and their cluster means. Identical vectors share coordinates."""
        members = stage(self.members.select(CUSTOMER_ID, "cluster", *self.dims))
        points = deduplicate_points(members, self.dims)
        embedding = join_skewed(
            members, tsne.embed(points, self.dims), self.dims, sizes=points
        )
        embedding = checkpoint(embedding.select(CUSTOMER_ID, "cluster", *tsne.AXES))
        means = embedding.groupBy("cluster").agg(
            *(expr(f"avg({axis}) AS center_{axis}") for axis in tsne.AXES)
        )
        return embedding.join(broadcast_if_small(means), "cluster").select(
            *embedding.columns, *means.columns[1:]
        )

    def calibration(self) -> DataFrame:
        """Return each cluster's member count, radius, variances and confidence threshold."""
        stats = with_cluster_stats(
            self.prepare("radii", "thresholds").dispersion, self.radii, radius="radius"
        )
        return with_cluster_stats(
            stats, self.thresholds, p20_confidence="threshold"
        ).select(
            "cluster",
            "n_members",
            "radius",
            *confidence.get_variance_columns(self.centres),
            "p20_confidence",
        )

    def centres_table(self) -> DataFrame:
        """Return each cluster's mean PCA coordinates, member count and raw feature means."""
        stats = (
            self.with_map(self.measured)
            .groupBy("cluster")
            .agg(
                expr("avg(pca_x) AS center_pca_x"),
                expr("avg(pca_y) AS center_pca_y"),
                expr("count(*) AS customer_count"),
                *(
                    expr(f"avg({feature}) AS {alias}")
                    for feature, alias in zip(FEATURES, _FEATURE_MEANS, strict=True)
                ),
            )
        )
        centres = self.centres.table(stats.sparkSession).select("cluster")
        return centres.join(broadcast_if_small(stats), "cluster", "left")

    def metadata(self, member_metrics: DataFrame) -> DataFrame:
        """Return each non-empty cluster's business name, CLTV statistics, fit metrics and share of marginal members."""
        medians = quantiles(
            self.measured, {"median_cltv": (CLTV_COLUMN, 0.5)}, by=["cluster"]
        )
        stats = member_metrics.groupBy("cluster").agg(
            expr("count(*) AS customer_count"),
            expr(f"avg({CLTV_COLUMN}) AS mean_cltv"),
            expr(f"stddev_samp({CLTV_COLUMN}) AS std_cltv"),
            expr("avg(silhouette_score) AS mean_silhouette"),
            expr("count_if(is_marginal) AS marginal_count"),
        )
        stats = with_cluster_stats(stats, self.thresholds, p20_confidence="threshold")
        stats = with_cluster_stats(
            stats,
            self.radii,
            median_rnd=f"radius / (radius + {to_sql_literal(confidence.EPSILON)})",
        )
        cluster_metadata = stats.join(
            broadcast_if_small(medians), "cluster"
        ).selectExpr(
            "cluster",
            "customer_count",
            "mean_cltv",
            "median_cltv",
            "std_cltv",
            "mean_silhouette",
            "p20_confidence",
            "median_rnd",
            "marginal_count",
            f"{percent('marginal_count', 'customer_count')} AS marginal_pct",
        )
        return with_cluster_names(cluster_metadata, self._names)

    def summary(self, member_metrics: DataFrame) -> DataFrame:
        """Aggregate distances, confidence and the share of marginal members into a single row."""
        quantile_specs = {
            "distance": ("dist_assigned", 0.5),
            "confidence": ("confidence_prob", 0.5),
        }
        medians, variance_ratios = run_concurrently(
            member_metrics.sparkSession,
            lambda: quantiles(self.assigned, quantile_specs).first(),
            lambda: self.plane.shares,
        )
        return member_metrics.selectExpr(
            "count(*) AS total_customers",
            f"{self.centres.count} AS num_clusters",
            "avg(dist_assigned) AS mean_distance_to_center",
            f"double({to_sql_literal(medians.distance)}) AS median_distance_to_center",
            "avg(dist_nearest_other) AS mean_distance_to_nearest_other",
            "avg(rnd_assigned) AS mean_rnd",
            "avg(margin_r) AS mean_margin_r",
            "avg(gap_euclid) AS mean_gap_euclid",
            "avg(confidence_prob) AS mean_confidence",
            f"double({to_sql_literal(medians.confidence)}) AS median_confidence",
            "avg(mahalanobis_first) AS mean_mahalanobis",
            "avg(gap_mahal) AS mean_gap_mahal",
            "avg(silhouette_score) AS mean_silhouette",
            "count_if(is_marginal) AS marginal_count",
            f"{percent('count_if(is_marginal)', 'count(*)')} AS marginal_pct",
            f"double({to_sql_literal(100 * sum(variance_ratios) or None)}) AS pca_variance_explained",
        )

    def _with_a_centre(self, members: DataFrame) -> DataFrame:
        if can_inline_centres(self.centres):
            return members.filter(is_in("cluster", self.centres.clusters))
        return with_cluster_stats(
            members, self.centres.table(members.sparkSession), _has_centre="true"
        ).filter("_has_centre")


def run_diagnostics(
    export: DataFrame, run: SavedRun, output: OutputFolder, with_tsne: bool = False
) -> DataFrame:
    """Write the four dashboard datasets and a summary, and return the per-member diagnostics.

    ``with_tsne`` adds t-SNE coordinates for each member and centre, which takes much longer.
    """
    diagnostics = Diagnostics(export, run, ["client_name", *BUSINESS_COLUMNS])
    projected = diagnostics.with_map(
        diagnostics.prepare("radii", "thresholds", "estimators", "plane").flagged()
    )
    member_metrics = projected.select(
        CUSTOMER_ID, "client_name", "cluster", *MEASURES, *BUSINESS_COLUMNS
    )
    centres = diagnostics.centres_table()
    if with_tsne:
        embedding = diagnostics.neighbourhood_map()
        member_metrics = member_metrics.join(
            embedding.select(CUSTOMER_ID, *tsne.AXES), CUSTOMER_ID
        )
        centres = centres.join(
            embedding.drop(CUSTOMER_ID, *tsne.AXES).distinct(), "cluster", "left"
        )
    member_metrics = stage(member_metrics)
    run_concurrently(
        export.sparkSession,
        lambda: output.write_csv("customer_diagnostics.csv", member_metrics),
        lambda: output.write_csv(
            "cluster_centers.csv", to_single_sorted_partition(centres, "cluster")
        ),
        lambda: output.write_csv(
            "cluster_metadata.csv",
            to_single_sorted_partition(diagnostics.metadata(member_metrics), "cluster"),
        ),
        lambda: output.write_csv(
            "marginal_customers.csv", rank_marginal_members(member_metrics)
        ),
        lambda: output.write_json(
            "summary.json", diagnostics.summary(member_metrics).first().asDict()
        ),
    )
    return member_metrics
