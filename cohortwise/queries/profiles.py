"""Queries that profile the saved clusters using the raw export columns."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.columns import FEATURES
from cohortwise.operators import distributions, profiles
from cohortwise.plans import reports
from cohortwise.runtime import materialise
from cohortwise.sources.book import DataCatalog
from cohortwise.sources.output import OutputFolder
from cohortwise.sources.runs import SavedRun


def cluster_description_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the active run's cluster summary tables and rank clusters by size, value, cross-selling and tenure."""
    catalog = DataCatalog(spark, sf_dir)
    output = OutputFolder.scratch(spark, "description")
    return reports.describe_clusters(
        catalog.export, SavedRun(catalog.assignments()), output
    )


def cluster_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each cluster of every saved run by size, medians, means, modes and product index."""
    catalog = DataCatalog(spark, sf_dir)
    return reports.profile_runs(
        catalog.export, catalog.all_assignments, OutputFolder.scratch(spark, "profiles")
    )


def normalised_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Min-max scale the cluster metrics to [0, 1] for the heatmap and radar chart."""
    means = profiles.cluster_means(
        DataCatalog(spark, sf_dir).members(), reports.CHARTED_FEATURES
    )
    return reports.build_chart_profiles(materialise(means))


def box_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute box plot statistics for each cluster and feature."""
    return reports.compute_box_plots(
        reports.materialise_report_members(DataCatalog(spark, sf_dir).members())
    )


def feature_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise correlations of the raw features within each cluster."""
    return distributions.feature_correlations(
        DataCatalog(spark, sf_dir).members(), FEATURES
    )


def cluster_economics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each cluster's total CLTV and premium, active percentage, and actual versus planned loss ratio."""
    return profiles.cluster_economics(DataCatalog(spark, sf_dir).members())
