"""Queries that compare the current clusters with the legacy segments."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.columns import CUSTOMER_ID, FEATURES, SEGMENT_COLUMN, CLTV_COLUMN
from cohortwise.operators import comparison
from cohortwise.operators.rows import missing_as_null
from cohortwise.plans import reports
from cohortwise.sources.book import DataCatalog
from cohortwise.sources.output import OutputFolder
from cohortwise.sources.runs import SavedRun


def segment_comparison_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all tables that compare clusters and segments, and return the alignment summary."""
    catalog = DataCatalog(spark, sf_dir)
    output = OutputFolder.scratch(spark, "comparison")
    return reports.compare_segments(
        catalog.export, SavedRun(catalog.assignments()), output
    )


def segment_crosstab(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each cluster's members by segment, and write the counts in wide format."""
    return reports.crosstab(
        DataCatalog(spark, sf_dir).members(), OutputFolder.scratch(spark, "crosstab")
    )


def migration_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distribution of each segment's members across clusters."""
    members = DataCatalog(spark, sf_dir).members().select("cluster", SEGMENT_COLUMN)
    return comparison.migration_matrix(comparison.count_by_segment(members))


def major_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the major segment-to-cluster flows, stacked for a Sankey diagram."""
    members = DataCatalog(spark, sf_dir).members().select("cluster", SEGMENT_COLUMN)
    return comparison.major_flows(comparison.count_by_segment(members))


def tier_penetration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the share of each segment in the three highest-value and three lowest-value clusters."""
    counts = comparison.count_by_segment(DataCatalog(spark, sf_dir).members())
    return comparison.tier_penetration(counts, comparison.select_value_tiers(counts))


def tier_composition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the highest- and lowest-value clusters and return the segment composition of each."""
    counts = comparison.count_by_segment(DataCatalog(spark, sf_dir).members())
    return comparison.tier_composition(counts, comparison.select_value_tiers(counts))


def segment_mismatches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List undervalued and at-risk premium customers, whose segment conflicts with their cluster's value tier."""
    members = (
        DataCatalog(spark, sf_dir)
        .members()
        .select(CUSTOMER_ID, "client_name", SEGMENT_COLUMN, "cluster", CLTV_COLUMN)
    )
    tiers = comparison.select_value_tiers(comparison.count_by_segment(members))
    return comparison.find_segment_mismatches(missing_as_null(members), tiers)


def group_homogeneity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare segments and clusters on each feature's mean and relative dispersion."""
    return comparison.group_homogeneity(DataCatalog(spark, sf_dir).members(), FEATURES)


def density_curves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return density curves for each feature in the premium segments and the highest-value clusters."""
    members = reports.materialise_report_members(DataCatalog(spark, sf_dir).members())
    return reports.premium_density_curves(
        members, comparison.select_value_tiers(comparison.count_by_segment(members))
    )
