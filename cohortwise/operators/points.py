"""Weighted points: the table that the fitting operators scan repeatedly.

A points table has the coordinates ``x1`` to ``xd`` and a ``weight``, the number of customers that
the row represents.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortwise.functions.arrays import chunks, column
from cohortwise.runtime import checkpoint, partition_count, spread

# Up to this many partial-sum values are collected directly; beyond that they are first aggregated with a shuffle.
DIRECT_SUM_VALUES = 1_000_000


def checkpoint_unit_weight_points(
    vectors: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Checkpoint every row as a point of weight 1, without a shuffle."""
    return repartition_and_checkpoint(vectors.selectExpr(*columns, "1L AS weight"))


def deduplicate_points(vectors: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate and checkpoint the rows, weighting each by its number of occurrences."""
    return repartition_and_checkpoint(count_duplicates(vectors, columns))


def count_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Group by ``columns`` and return each group's row count as ``weight``."""
    return df.groupBy(*columns).agg(expr("count(*) AS weight"))


def repartition_and_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame with enough partitions to use the available cores."""
    checkpointed_df = checkpoint(df)
    repartitioned_df = spread(checkpointed_df)
    return (
        checkpointed_df
        if repartitioned_df is checkpointed_df
        else checkpoint(repartitioned_df)
    )


def sum_over_partitions(
    points: DataFrame,
    size: int,
    partition_func: Callable[[Iterable[pa.Table]], Iterable[np.ndarray]],
) -> np.ndarray:
    """Sum the fixed-size arrays that ``partition_func`` yields for the chunks of each partition."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(partition_func(chunks(batches)), np.zeros(size))
        yield pa.record_batch(
            {"slot": np.flatnonzero(total), "value": total[total != 0]}
        )

    sums = points.mapInArrow(sum_partition, "slot bigint, value double")
    if partition_count(points) * size > DIRECT_SUM_VALUES:
        sums = sums.groupBy("slot").agg(expr("sum(value) AS value"))
    table = sums.toArrow()
    return np.bincount(column(table, "slot"), column(table, "value"), size)
