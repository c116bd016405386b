"""Periodic jobs that merge updates into the customer table and recluster it."""

from dataclasses import replace

from pyspark.sql import DataFrame

from cohortwise.columns import CUSTOMER_ID, FEATURES, TEXT_COLUMNS
from cohortwise.operators.agreement import transitions
from cohortwise.operators.feed import merge_updates
from cohortwise.plans.segmentation import segment, write_run
from cohortwise.settings import Settings
from cohortwise.sources import files, runs
from cohortwise.sources.output import OutputFolder, to_single_sorted_partition
from cohortwise.sources.versions import VersionedTable

REFRESHED_COLUMNS = (*FEATURES, *TEXT_COLUMNS)

_RUN_PREFIX = "run-"


def refresh_export(
    export: DataFrame, updates: DataFrame, output: OutputFolder
) -> DataFrame:
    """Merge updates into the versioned customer table, initialised from the export, and return the new version.

    The previous version stays readable until the new one is complete.
    """
    initial_snapshot = merge_updates(
        export.select(CUSTOMER_ID, "client_name", *REFRESHED_COLUMNS),
        updates,
        REFRESHED_COLUMNS,
    )
    table = VersionedTable(output / "customers", initial_snapshot.schema)
    version = table.latest_version()
    if version is None:
        return table.replace(0, initial_snapshot)
    return table.replace(
        version + 1, merge_updates(table.read(), updates, REFRESHED_COLUMNS)
    )


def resegment(
    customers: DataFrame,
    current_assignments: DataFrame,
    archive: OutputFolder,
    settings: Settings,
) -> DataFrame:
    """Recluster the customers, archive the run, and return each customer's ``old_cluster`` and ``new_cluster``.

    ``current_assignments`` is the baseline for the comparison. Finished runs are never modified; an
    interrupted run is overwritten.
    """
    output = _next_run_folder(archive)
    explanatory_cols = [
        name for name in settings.explanatory if name in customers.columns
    ]
    segmentation = segment(customers, replace(settings, explanatory=explanatory_cols))

    def compare_assignments(assignments: DataFrame) -> DataFrame:
        joined = assignments.join(
            current_assignments.selectExpr(CUSTOMER_ID, "cluster AS old_cluster"),
            CUSTOMER_ID,
            "left",
        )
        return joined.selectExpr(CUSTOMER_ID, "old_cluster", "cluster AS new_cluster")

    def write_transitions() -> None:
        counts = transitions(
            compare_assignments(segmentation.assignments), "old_cluster", "new_cluster"
        )
        output.write_csv(
            "transitions.csv",
            to_single_sorted_partition(counts, "from_cluster", "to_cluster"),
        )

    write_run(segmentation, output, write_transitions)
    return compare_assignments(runs.read_assignments(output))


def _next_run_folder(archive: OutputFolder) -> OutputFolder:
    latest_number = max(
        files.list_child_numbers(archive.spark, archive.path, _RUN_PREFIX), default=1
    )
    latest_folder = archive / f"{_RUN_PREFIX}{latest_number}"
    return (
        archive / f"{_RUN_PREFIX}{latest_number + 1}"
        if runs.is_finished(latest_folder)
        else latest_folder
    )
