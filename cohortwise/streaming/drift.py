"""Monitor drift in the cluster distribution of incoming customers against the saved run's baseline.

Each customer is counted once per month, using its latest update in that month. These updates are held in keyed state.
When a new update supersedes one, the month's count is decremented for the old cluster and incremented for the new one.
Only these deltas are emitted, so a micro-batch's cost does not depend on how many customers its months already have.
"""

from collections.abc import Iterable, Iterator, Sequence
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cohortwise.columns import CUSTOMER_ID
from cohortwise.functions.arrays import chunks, column
from cohortwise.operators.feed import UPDATE_ORDER, months_of, period_start
from cohortwise.operators.points import count_duplicates
from cohortwise.operators.scoring import Model
from cohortwise.runtime import materialise, stage
from cohortwise.sources.output import OutputFolder
from cohortwise.streaming.source import apply_batches, build_scored_stream

# Each state key covers one month and a bucket of this many customer IDs. This bounds the state per key regardless of
# feed size and avoids a Python call per customer. Existing checkpoints depend on this value.
IDS_PER_KEY = 4096

_UPDATE_DTYPE = np.dtype(
    [
        ("month_start", "<M8[D]"),
        (CUSTOMER_ID, "<i8"),
        ("as_of", "<M8[us]"),
        ("update_id", "<i8"),
        ("cluster", "<i4"),
    ]
)
_CHANGE_SCHEMA = "cluster int, change bigint, month_start date"
_DRIFT_SCHEMA = "cluster int, n_customers bigint, share double, baseline_share double, drift double, month_start date"


def track_drift(
    feed_df: DataFrame, model: Model, saved_df: DataFrame, output: OutputFolder
) -> DataFrame:
    """Update and return a table comparing monthly cluster shares with the baseline assignments in ``saved_df``.

    Each micro-batch writes its deltas to its own partitions and then overwrites the affected months. Both
    writes are idempotent, so a batch can be replayed after a restart.
    """
    sizes_df = model.clusters(output.spark).join(
        count_duplicates(saved_df, ["cluster"]), "cluster", "left"
    )
    baseline_df = materialise(
        sizes_df.selectExpr(
            "cluster",
            f"coalesce(weight, 0) / {saved_df.count() or 1} AS baseline_share",
        )
    )

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        net_changes_df = batch_df.groupBy("month_start", "cluster").agg(
            F.sum("change").alias("change")
        )
        changes_df = stage(net_changes_df.withColumn("batch", lit(batch_number)))
        if months := months_of(changes_df):
            output.write_partitions(
                "changes.parquet", changes_df, "month_start", "batch"
            )
            stored_df = output.read_parquet("changes.parquet", _CHANGE_SCHEMA).where(
                col("month_start").isin(months)
            )
            output.write_partitions(
                "drift.parquet",
                _build_drift_table(stored_df, baseline_df, months),
                "month_start",
            )

    (output / "drift.parquet").create()
    apply_batches(
        _count_changes(build_scored_stream(feed_df, model, output)),
        output,
        process_batch,
    )
    return output.read_parquet("drift.parquet", _DRIFT_SCHEMA).selectExpr(
        "month_start", "* EXCEPT (month_start)"
    )


def _count_changes(scored_df: DataFrame) -> DataFrame:
    """Convert scored updates into a stream of customer count deltas (``change``) per month and cluster."""
    month_expr = period_start("as_of", "month")
    dated_df = scored_df.where("as_of IS NOT NULL").selectExpr(
        month_expr, CUSTOMER_ID, *UPDATE_ORDER, "cluster"
    )
    return (
        dated_df.mapInArrow(
            _pack_latest_updates_by_key, "month_start date, ids bigint, updates binary"
        )
        .groupBy("month_start", "ids")
        .applyInPandasWithState(
            _update_assignment_state,
            _CHANGE_SCHEMA,
            "updates binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )


def _pack_latest_updates_by_key(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Serialize the latest updates by state key, deduplicating map-side to reduce customer skew before the shuffle."""
    for table in chunks(batches):
        updates = _latest(
            np.rec.fromarrays(
                [column(table, name) for name in _UPDATE_DTYPE.names], _UPDATE_DTYPE
            )
        )
        months = updates["month_start"]
        id_buckets = updates[CUSTOMER_ID] // IDS_PER_KEY
        end_indices = _find_group_end_indices(months, id_buckets)
        serialized = [
            group.tobytes() for group in np.split(updates, end_indices[:-1] + 1)
        ]
        yield pa.record_batch(
            {
                "month_start": months[end_indices],
                "ids": id_buckets[end_indices],
                "updates": serialized,
            }
        )


def _update_assignment_state(
    key: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    old_state = new_state = np.frombuffer(
        state.get[0] if state.exists else b"", _UPDATE_DTYPE
    )
    for pdf in arrivals:
        new_state = _latest(
            np.concatenate(
                [new_state, np.frombuffer(b"".join(pdf["updates"]), _UPDATE_DTYPE)]
            )
        )
    if not np.array_equal(old_state, new_state):
        state.update((new_state.tobytes(),))
        clusters, cluster_indices = np.unique(
            np.append(old_state["cluster"], new_state["cluster"]), return_inverse=True
        )
        deltas = np.bincount(
            cluster_indices, np.repeat([-1, 1], [len(old_state), len(new_state)])
        ).astype(np.int64)
        yield pd.DataFrame(
            {"cluster": clusters, "change": deltas, "month_start": key[0]}
        )


def _latest(updates: np.ndarray) -> np.ndarray:
    """Return the latest update per month and customer, sorted by those keys."""
    sorted_updates = updates[
        np.lexsort([updates[name] for name in reversed(_UPDATE_DTYPE.names)])
    ]
    return sorted_updates[
        _find_group_end_indices(
            sorted_updates["month_start"], sorted_updates[CUSTOMER_ID]
        )
    ]


def _find_group_end_indices(*keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.append(np.any([key[1:] != key[:-1] for key in keys], axis=0), True)
    )


def _build_drift_table(
    changes_df: DataFrame, baseline_df: DataFrame, months: Sequence[date]
) -> DataFrame:
    sizes_df = changes_df.groupBy("month_start", "cluster").agg(
        F.sum("change").alias("n_customers")
    )
    return (
        baseline_df.withColumn("month_start", explode(lit(list(months))))
        .join(sizes_df, ["month_start", "cluster"], "left")
        .fillna({"n_customers": 0})
        .selectExpr(
            "*",
            "n_customers / sum(n_customers) OVER (PARTITION BY month_start) AS share",
        )
        .selectExpr(
            "* EXCEPT (baseline_share)",
            "baseline_share",
            "share - baseline_share AS drift",
        )
    )
