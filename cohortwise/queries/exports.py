"""Queries that ingest, validate, filter and write customer exports."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.columns import (
    CUSTOMER_ID,
    EXPORT_COLUMNS,
    FEATURES,
    INSPECTION_FLAG_COLUMN,
    PRODUCT_COUNT_COLUMN,
)
from cohortwise.operators import rows, sampling
from cohortwise.plans import exchange, reports
from cohortwise.runtime import stage
from cohortwise.sources.book import DataCatalog
from cohortwise.sources.csv_export import ACCEPTED
from cohortwise.sources.output import OutputFolder
from cohortwise.sources.runs import SavedRun

# Active mid-market customers with two products. The last two filters (unknown column, malformed) are skipped.
FILTERS = (
    " customer_portfolio = MID",
    "active_customer=y",
    "num_cross_sold_ly=2.0",
    "branch=North",
    "active",
)

DRY_RUN_ROWS = 5_000


def csv_export_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the raw CSV export into a typed table, with a status column identifying rejected lines."""
    raw_lines = DataCatalog(spark, sf_dir).table("export_lines")
    accepted, rejected = exchange.ingest_csv(
        raw_lines, OutputFolder.scratch(spark, "ingest")
    )
    lines = accepted.selectExpr("*", f"'{ACCEPTED}' AS status").unionByName(
        rejected, allowMissingColumns=True
    )
    return lines.select("file_name", "line_no", "status", *EXPORT_COLUMNS)


def export_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the export columns with null, invalid and negative counts and min/max values."""
    return exchange.validate_export(
        DataCatalog(spark, sf_dir).export, OutputFolder.scratch(spark, "validation")
    )


def float32_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a single-precision copy of the export without client names, and read it back."""
    return exchange.store_slim_copy(
        DataCatalog(spark, sf_dir).export, OutputFolder.scratch(spark, "slim-copy")
    )


def filter_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select a run's customers using COLUMN=VALUE filters, excluding inspection-only customers."""
    return rows.exclude_flagged(
        rows.apply_filters(DataCatalog(spark, sf_dir).export, FILTERS)
    ).select(
        CUSTOMER_ID,
        "client_name",
        "customer_portfolio",
        "active_customer",
        PRODUCT_COUNT_COLUMN,
        INSPECTION_FLAG_COLUMN,
    )


def dry_run_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the first ``DRY_RUN_ROWS`` customers by ID, then filter to active customers for a dry run."""
    export = DataCatalog(spark, sf_dir).export.select(
        CUSTOMER_ID, "active_customer", *FEATURES
    )
    active = rows.apply_filters(
        rows.take_first_rows(export, DRY_RUN_ROWS, [CUSTOMER_ID]), ["active_customer=Y"]
    )
    return rows.missing_as_null(active.select(CUSTOMER_ID, "row_no", *FEATURES))


def capped_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cap the features and the outlier-prone loss ratio at their 99th percentiles."""
    columns = [*FEATURES, "actual_loss_ratio"]
    return rows.cap_at_quantile(
        DataCatalog(spark, sf_dir).export.select(CUSTOMER_ID, *columns), columns, 0.99
    )


def labelled_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the active run's assignments and cluster names to CSV for downstream systems, and read it back."""
    catalog = DataCatalog(spark, sf_dir)
    run = SavedRun(catalog.assignments(), names=catalog.names())
    return exchange.export_labels(
        catalog.export, run, OutputFolder.scratch(spark, "labels")
    )


def stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hold out 25% of the clustered customers, stratified by cluster."""
    members = stage(
        rows.drop_noise(DataCatalog(spark, sf_dir).members()).select(
            CUSTOMER_ID, "cluster"
        )
    )
    return sampling.stratified_split(members, [CUSTOMER_ID])


def scatter_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample 10,000 members for a scatter plot of lifetime value against premium, with outliers capped."""
    return reports.scatter_sample(DataCatalog(spark, sf_dir).members())
