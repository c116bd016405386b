"""Track each customer's cluster transitions (moves), correcting for late-arriving updates.

The log stores a row (step) for every timestamped update, since late data can turn any of them into a transition. Each
step records the customer's previous cluster within the month. A new update can change that value only for the next
step, so a micro-batch writes its new steps and at most as many revisions to its own partitions. Transitions across
month boundaries and sequence numbers are computed on read.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from cohortwise.columns import CUSTOMER_ID
from cohortwise.operators.feed import UPDATE_ORDER, months_of, period_start
from cohortwise.operators.joins import join_skewed
from cohortwise.operators.ranking import latest_per_key, with_lag, with_row_number
from cohortwise.operators.scoring import Model
from cohortwise.runtime import stage
from cohortwise.sources.output import OutputFolder
from cohortwise.streaming.source import apply_batches, build_scored_stream

JOURNEYS_TABLE = "journeys.parquet"

_SCHEMA = """
    customer_id bigint, as_of timestamp_ntz, update_id bigint, cluster int, previous int, is_revision boolean,
    month_start date, batch bigint
"""

# Grouping keys for one customer's steps within a month.
_CUSTOMER_MONTH_KEYS = [CUSTOMER_ID, "month_start"]
_STEP_EXPR = "struct(as_of, update_id, cluster)"


def track_moves(feed_df: DataFrame, model: Model, output: OutputFolder) -> DataFrame:
    """Update the log and return the result of :func:`read_moves`.

    Updates are deduplicated in streaming state, and each micro-batch reads only the month partitions it affects.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        new_df = stage(batch_df)
        history_df = output.read_parquet(JOURNEYS_TABLE, _SCHEMA).filter(
            f"batch < {batch_number} AND NOT is_revision"
        )
        stored_df = history_df.filter(col("month_start").isin(months_of(new_df)))
        steps_df = (
            new_df
            if stored_df.isEmpty()
            else new_df.unionByName(_get_surrounding_steps(new_df, stored_df))
        )
        lagged_df = with_lag(
            steps_df, "struct(cluster, is_revision)", UPDATE_ORDER, _CUSTOMER_MONTH_KEYS
        )
        changed_df = lagged_df.filter("NOT is_revision OR NOT previous.is_revision")
        output_df = changed_df.withColumns(
            {"previous": col("previous.cluster"), "batch": lit(batch_number)}
        )
        output.write_partitions(JOURNEYS_TABLE, output_df, "month_start", "batch")

    month_expr = period_start("as_of", "month")
    dated_df = build_scored_stream(feed_df, model, output).filter("as_of IS NOT NULL")
    incoming_df = dated_df.selectExpr(
        CUSTOMER_ID, month_expr, *UPDATE_ORDER, "cluster", "false AS is_revision"
    )
    (output / JOURNEYS_TABLE).create()
    apply_batches(incoming_df.dropDuplicates(["update_id"]), output, process_batch)
    return read_moves(output)


def read_moves(output: OutputFolder) -> DataFrame:
    """Return all logged cluster transitions with ``from_cluster``, ``to_cluster`` and a per-customer ``move_no``."""
    journeys_df = output.read_parquet(JOURNEYS_TABLE, _SCHEMA)
    revisions_df = journeys_df.filter("is_revision")
    unrevised_df = journeys_df.filter("NOT is_revision").join(
        revisions_df.select("update_id"), "update_id", "left_anti"
    )
    within_month_df = unrevised_df.unionByName(
        latest_per_key(revisions_df, ["update_id"], ["batch"])
    )
    previous_cluster_expr = f"lag(last.cluster) OVER (PARTITION BY {CUSTOMER_ID} ORDER BY month_start) AS previous"
    cross_month_df = (
        journeys_df.groupBy(*_CUSTOMER_MONTH_KEYS)
        .agg(expr(f"min({_STEP_EXPR}) AS first"), expr(f"max({_STEP_EXPR}) AS last"))
        .selectExpr(CUSTOMER_ID, "first.*", previous_cluster_expr)
    )
    moves_df = stage(
        cross_month_df.union(within_month_df.select(cross_month_df.columns)).filter(
            "previous != cluster"
        )
    )
    return with_row_number(
        moves_df, "move_no", UPDATE_ORDER, by=[CUSTOMER_ID]
    ).selectExpr(
        "update_id",
        CUSTOMER_ID,
        "as_of",
        "move_no",
        "previous AS from_cluster",
        "cluster AS to_cluster",
    )


def _get_surrounding_steps(new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return stored steps within each customer-month's range of new updates, plus the nearest step on either side."""
    bounds_df = new_df.groupBy(*_CUSTOMER_MONTH_KEYS).agg(
        expr(f"min({_STEP_EXPR}) AS first"), expr(f"max({_STEP_EXPR}) AS last")
    )
    matched_df = stage(
        join_skewed(
            stored_df.selectExpr(*_CUSTOMER_MONTH_KEYS, f"{_STEP_EXPR} AS step"),
            bounds_df,
            _CUSTOMER_MONTH_KEYS,
        )
    )
    adjacent_expr = expr(
        "array(max(step) FILTER (WHERE step < first), min(step) FILTER (WHERE step > last)) AS steps"
    )
    adjacent_df = (
        matched_df.groupBy(*_CUSTOMER_MONTH_KEYS)
        .agg(adjacent_expr)
        .selectExpr(*_CUSTOMER_MONTH_KEYS, "explode(array_compact(steps)) AS step")
    )
    in_range_df = matched_df.filter("step > first AND step < last").select(
        *_CUSTOMER_MONTH_KEYS, "step"
    )
    return in_range_df.union(adjacent_df).selectExpr(
        *_CUSTOMER_MONTH_KEYS, "step.*", "true AS is_revision"
    )
