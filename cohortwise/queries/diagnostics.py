"""Cluster assignment diagnostics for the active run, at customer, cluster and dataset level."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.columns import CUSTOMER_ID, FEATURES, SEGMENT_COLUMN, CLTV_COLUMN
from cohortwise.functions.sql import to_sql_literal
from cohortwise.operators import review
from cohortwise.operators.distributions import compute_histograms
from cohortwise.operators.scoring import with_center_distances
from cohortwise.plans.diagnostics import Diagnostics, run_diagnostics
from cohortwise.runtime import checkpoint
from cohortwise.sources.book import DataCatalog
from cohortwise.sources.output import OutputFolder

SEARCH_TEXT = "café"

_CONFIDENCE_COLUMNS = ("dist_assigned", "confidence_prob", "margin_r")


def distance_diagnostics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the dashboard datasets and return the full per-customer diagnostics."""
    catalog = DataCatalog(spark, sf_dir)
    return run_diagnostics(
        catalog.export, catalog.run(), OutputFolder.scratch(spark, "diagnostics")
    )


def center_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each member's raw and radius-normalised distances to its assigned and nearest other centroid."""
    diagnostics = _load_diagnostics(spark, sf_dir)
    return diagnostics.with_margins(diagnostics.measured).drop(*diagnostics.dims)


def soft_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each member's diagonal Mahalanobis distances and the probability of its most likely cluster."""
    metrics = [
        "mahalanobis_first",
        "mahalanobis_second",
        "gap_mahal",
        "confidence_prob",
        "alt_label_from_prob",
    ]
    return _load_diagnostics(spark, sf_dir).assigned.select(
        CUSTOMER_ID, "cluster", *metrics
    )


def cluster_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each cluster's radius, variances and confidence threshold."""
    return _load_diagnostics(spark, sf_dir).calibration()


def pca_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project each member onto the first two principal components."""
    diagnostics = _load_diagnostics(spark, sf_dir)
    share_x, share_y = map(
        to_sql_literal,
        diagnostics.plane.shares if any(diagnostics.plane.shares) else (None, None),
    )
    return diagnostics.with_map(diagnostics.measured).selectExpr(
        CUSTOMER_ID,
        "cluster",
        "pca_x",
        "pca_y",
        f"double({share_x}) AS share_x",
        f"double({share_y}) AS share_y",
    )


def tsne_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each member's t-SNE embedding (perplexity 30) and its cluster's mean coordinates."""
    return _load_diagnostics(spark, sf_dir).neighbourhood_map()


def marginal_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank marginal members, worst fit first, and write them to CSV for review."""
    marginal = (
        _load_diagnostics(spark, sf_dir, "client_name", CLTV_COLUMN)
        .flagged()
        .filter("is_marginal")
    )
    metrics = [
        "nearest_other_cluster",
        "confidence_prob",
        "margin_r",
        "silhouette_score",
    ]
    selected = checkpoint(
        marginal.select(
            CUSTOMER_ID, "client_name", "cluster", *metrics, CLTV_COLUMN, "is_marginal"
        )
    )
    ranked = review.rank_marginal_members(selected).drop("is_marginal")
    OutputFolder.scratch(spark, "review").write_csv("marginal_customers.csv", ranked)
    return ranked


def cluster_centers_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each cluster's projected coordinates, size and raw feature means."""
    return _load_diagnostics(spark, sf_dir, *FEATURES).centres_table()


def cluster_metadata(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each cluster's business name, lifetime value, fit metrics and share of marginal members."""
    diagnostics = _load_diagnostics(spark, sf_dir, CLTV_COLUMN)
    return diagnostics.metadata(diagnostics.flagged())


def diagnostics_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise the run's distances, confidence and share of marginal members in one row."""
    diagnostics = _load_diagnostics(spark, sf_dir)
    return diagnostics.summary(diagnostics.flagged())


def diagnostic_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute histograms of both centroid distances and confidence, with 50 equal-width bins each."""
    metrics = ["dist_assigned", "dist_nearest_other", "confidence_prob"]
    return compute_histograms(
        checkpoint(_load_diagnostics(spark, sf_dir).assigned.select(*metrics)), metrics
    )


def fit_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bucket each member's distance, confidence ratio and silhouette score into labelled bands."""
    diagnostics = _load_diagnostics(spark, sf_dir)
    return review.with_fit_bands(
        diagnostics.with_silhouette(diagnostics.measured)
    ).select(
        CUSTOMER_ID,
        "cluster",
        "dist_assigned",
        "confidence_ratio",
        "distance_band",
        "ratio_band",
        "silhouette_score",
        "silhouette_band",
        "is_marginal_fixed",
    )


def slice_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Precompute the dashboard KPIs for every slice by cluster, legacy segment and portfolio."""
    return review.slice_kpis(
        _load_diagnostics(spark, sf_dir, SEGMENT_COLUMN, "customer_portfolio").flagged()
    )


def confidence_quadrants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify members into quadrants by distance and confidence."""
    assigned = _load_diagnostics(spark, sf_dir).assigned
    return review.confidence_quadrants(
        assigned.select(CUSTOMER_ID, "cluster", "dist_assigned", "confidence_prob")
    )


def top_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten members by lifetime value per cluster and portfolio, with confidence metrics."""
    group_keys = ["cluster", "customer_portfolio"]
    members = _load_diagnostics(
        spark, sf_dir, "customer_portfolio", "client_name", CLTV_COLUMN
    ).confident()
    top_members = review.top_customers(members, group_keys)
    return top_members.select(
        CUSTOMER_ID,
        *group_keys,
        "value_rank",
        "client_name",
        CLTV_COLUMN,
        *_CONFIDENCE_COLUMNS,
    )


def farthest_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each cluster's ten members farthest from the centroid, labelled as outliers or boundary cases."""
    diagnostics = _load_diagnostics(spark, sf_dir, "client_name")
    farthest = review.farthest_members(diagnostics.with_margins(diagnostics.measured))
    metrics = ["dist_assigned", "nearest_other_cluster", "margin_r", "case_type"]
    return farthest.select(
        CUSTOMER_ID, "cluster", "distance_rank", "client_name", *metrics
    )


def customer_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search members by name substring and return their cluster and confidence metrics."""
    matches = review.find_customers(
        _load_diagnostics(spark, sf_dir, "client_name").confident(), SEARCH_TEXT
    )
    return matches.select(
        CUSTOMER_ID, "client_name", "cluster", *_CONFIDENCE_COLUMNS, "detail"
    )


def cluster_tightness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank clusters by mean distance to the centroid, in descending order."""
    return review.cluster_tightness(_load_diagnostics(spark, sf_dir).assigned)


def cluster_adjacency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count members for each pair of assigned cluster and nearest other cluster."""
    diagnostics = _load_diagnostics(spark, sf_dir)
    return review.cluster_adjacency(
        with_center_distances(diagnostics.members, diagnostics.centres)
    )


def _load_diagnostics(spark: SparkSession, sf_dir: str, *columns: str) -> Diagnostics:
    catalog = DataCatalog(spark, sf_dir)
    return Diagnostics(catalog.export, catalog.run(), columns)
