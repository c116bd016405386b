"""Row numbers and running aggregates for groups too large for a single task.

A window function sends a whole group to one task. These operators use a range-partitioned sort
instead, so a skewed group is spread across partitions in proportion to its size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from cohortwise.functions.sql import quote_identifier
from cohortwise.runtime import broadcast_if_small, checkpoint

# Rows per chunk, which bounds how much of a group a window processes at a time.
STRETCH_ROWS = 100_000


def with_row_number(
    df: DataFrame, name: str, order: Sequence[str | Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based bigint row number within each ``by`` group.

    ``order`` must break all ties. The sorted table is checkpointed, so the numbers cannot change
    when a task is retried. Each partition numbers its own rows; a count per partition and group
    then supplies the offsets. Without ``by`` there is one offset per partition, so they are always
    broadcast and the result stays sorted.
    """
    join_key_sql = f"struct({', '.join(['spark_partition_id() AS part', *map(quote_identifier, by)])}) AS _piece"
    sorted_df = checkpoint(
        df.orderBy(*by, *order).selectExpr(
            "*", join_key_sql, "monotonically_increasing_id() AS _serial"
        )
    )
    keys_sql = ", ".join(["0", *(f"_piece.{quote_identifier(key)}" for key in by)])
    offsets_df = (
        sorted_df.groupBy("_piece")
        .agg(expr("count(*) AS size"), expr("min(_serial) AS first"))
        .selectExpr(
            "_piece",
            f"sum(size) OVER (PARTITION BY {keys_sql} ORDER BY _piece.part) - size - first AS _offset",
        )
    )
    joined_df = sorted_df.join(
        broadcast_if_small(offsets_df) if by else broadcast(offsets_df), "_piece"
    )
    return joined_df.selectExpr(
        *map(quote_identifier, df.columns),
        f"_serial + _offset + 1 AS {quote_identifier(name)}",
    )


def with_running_sums(
    df: DataFrame, sums: Mapping[str, str], order: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add a per-group running sum, including the current row, for each name and SQL expression in ``sums``."""
    chunked_df = with_row_number(df, "_row", [*by, *order]).selectExpr(
        "*", f"{_chunk_id_sql('_row')} AS _stretch"
    )
    return _chunked_running_sums(chunked_df, sums, by).select(*df.columns, *sums)


def with_lag(
    df: DataFrame, value: str, order: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add ``previous``, the SQL expression ``value`` on the group's preceding row, or null on its first row.

    The last row of each chunk is duplicated into the next so that the lag works across chunk boundaries.
    """
    window = (
        f"PARTITION BY _stretch, {', '.join(map(quote_identifier, by))} ORDER BY _row"
    )
    return (
        with_row_number(df, "_row", [*by, *order])
        .selectExpr(
            "*",
            f"explode(sequence({_chunk_id_sql('_row')}, {_chunk_id_sql('_row + 1')})) AS _stretch",
        )
        .selectExpr("*", f"lag({value}) OVER ({window}) AS previous")
        .filter(f"_stretch = {_chunk_id_sql('_row')}")
        .drop("_row", "_stretch")
    )


def _chunk_id_sql(row_number_sql: str) -> str:
    return f"({row_number_sql} - 1) DIV {STRETCH_ROWS}"


def _chunked_running_sums(
    chunked_df: DataFrame, sums: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    """Compute running sums within each chunk of the sorted table, then add the totals of preceding chunks."""
    keys_sql = ", ".join(map(quote_identifier, by))
    window_frame = "ORDER BY _row ROWS UNBOUNDED PRECEDING"
    local_sum_exprs = (
        f"sum({sql}) OVER (PARTITION BY _stretch, {keys_sql} {window_frame}) AS _local_{name}"
        for name, sql in sums.items()
    )
    local_sums_df = checkpoint(chunked_df.selectExpr("*", *local_sum_exprs))
    offsets_df = local_sums_df.filter(
        f"_stretch < {_chunk_id_sql('_row + 1')}"
    ).selectExpr(
        *map(quote_identifier, by),
        "_stretch + 1 AS _stretch",
        *(
            f"sum(_local_{name}) OVER (PARTITION BY {keys_sql} {window_frame}) AS _carried_{name}"
            for name in sums
        ),
    )
    joined_df = local_sums_df.join(
        broadcast_if_small(offsets_df), [*by, "_stretch"], "left"
    )
    return joined_df.selectExpr(
        "*",
        *(f"_local_{name} + coalesce(_carried_{name}, 0) AS {name}" for name in sums),
    )


def top_per_group(
    df: DataFrame, count: int, name: str, order: Sequence[Column], by: Sequence[str]
) -> DataFrame:
    """Return the first ``count`` rows of each group with a 1-based row number.

    Spark also applies a row number limit before the shuffle, so each map task sends at most
    ``count`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(name, row_number).filter(
        f"{quote_identifier(name)} <= {count}"
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``. Partial aggregation reduces hot keys before the shuffle."""
    value_columns = [name for name in df.columns if name not in (*keys, *order)]
    latest_expr = expr(
        f"max(struct({', '.join(map(quote_identifier, (*order, *value_columns)))})) AS _latest"
    )
    return (
        df.groupBy(*keys)
        .agg(latest_expr)
        .selectExpr(
            *(
                (
                    quote_identifier(name)
                    if name in keys
                    else f"_latest.{quote_identifier(name)}"
                )
                for name in df.columns
            )
        )
    )
