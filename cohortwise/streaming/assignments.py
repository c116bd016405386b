"""Maintain each customer's current cluster assignment for the account managers' system."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortwise.columns import CUSTOMER_ID
from cohortwise.operators.feed import NEVER_UPDATED, latest_updates
from cohortwise.operators.scoring import Model
from cohortwise.sources.output import OutputFolder
from cohortwise.sources.versions import VersionedTable
from cohortwise.streaming.source import apply_batches

_SCHEMA = "customer_id bigint, saved_cluster int, cluster int, update_id bigint, as_of timestamp_ntz"


def upsert_assignments(
    feed_df: DataFrame,
    model: Model,
    saved_df: DataFrame,
    output: OutputFolder,
    write_snapshot: bool = False,
) -> DataFrame:
    """Seed the table from ``saved_df``, upsert the cluster of each customer's latest update, and return the table.

    The latest record is resolved on read with a max aggregate, so each micro-batch writes its own latest records
    without reading the table, and late or replayed updates cannot override newer ones. ``write_snapshot`` also
    compacts the table into one Parquet directory at the end, for consumers that cannot merge changes.
    """
    table = VersionedTable(output / "assignments", _SCHEMA, _merge_assignments)
    table.replace(
        0,
        saved_df.selectExpr(
            CUSTOMER_ID, "cluster AS saved_cluster", "cluster", *NEVER_UPDATED
        ),
    )

    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        latest_df = model.label(latest_updates(batch_df, model.feature_names))
        rows = latest_df.selectExpr(
            CUSTOMER_ID, "int(NULL) AS saved_cluster", "cluster", "update_id", "as_of"
        )
        table.upsert(version, rows)

    apply_batches(feed_df, output, upsert_batch)
    return table.compact() if write_snapshot else table.read()


def _merge_assignments(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(CUSTOMER_ID)
        .agg(
            expr("max(saved_cluster) AS saved_cluster"),
            expr("max(struct(as_of, update_id, cluster)) AS winner"),
        )
        .select(
            CUSTOMER_ID,
            "saved_cluster",
            "winner.cluster",
            "winner.update_id",
            "winner.as_of",
        )
    )
