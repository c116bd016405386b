"""Exact quantiles computed without collecting a group's values in a single task.

Spark's ``percentile`` keeps every distinct value of a group in one task's memory, and
``percentile_approx`` neither interpolates nor is exact. This module builds a histogram with
logarithmic buckets, uses cumulative counts to locate the target ranks, and refines only the buckets
that contain them. Each pass is an aggregation that shuffles counts, not rows. Two passes are enough
for tens of millions of rows, and each further pass multiplies that by thousands.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortwise.functions.sql import finite_or_null, to_sql_literal, quote_identifier
from cohortwise.runtime import broadcast_if_small, materialise

# Ranges with at most this many rows are counted per distinct value; larger ones use equal-width buckets.
VALUE_BY_VALUE_ROWS = 200_000
_BUCKETS_PER_RANGE = 4096

# Each bucket is about 2% wide. The offset keeps the bucket of the smallest positive double above that of 0.
_LOG_BUCKET_SQL = (
    "signum(value) * (floor(ln(greatest(abs(value), 4.9E-324D)) * 48) + 40000)"
)


def order_statistics(
    values_df: DataFrame, by: Sequence[str], ranks_sql: str, weight: str = "1"
) -> DataFrame:
    """Find the values at given ranks within each group of the double column ``value``.

    ``ranks_sql`` is a SQL array of 0-based ranks. It may use ``n_rows`` and ``n_values``, the group's
    counts with and without nulls. Each row counts ``weight`` times. The result has the group keys, both
    counts, and each matching ``value`` with the requested ``ranks`` it covers. An all-null group
    produces one row with a null value.
    """
    keys = [quote_identifier(key) for key in by]
    keys_sql = ", ".join(keys)
    agg_exprs = [
        expr(f"sum({weight}) AS size"),
        expr("min(value) AS low"),
        expr("max(value) AS high"),
    ]
    histogram_df = (
        values_df.groupBy(*by, expr(f"{_LOG_BUCKET_SQL} AS cell"))
        .agg(*agg_exprs)
        .selectExpr(
            "*",
            f"sum(size) OVER (PARTITION BY {keys_sql}) AS n_rows",
            f"sum(nvl2(cell, size, 0)) OVER (PARTITION BY {keys_sql}) AS n_values",
            f"sum(size) OVER (PARTITION BY {keys_sql} ORDER BY cell NULLS LAST ROWS UNBOUNDED PRECEDING) - size AS below",
        )
        .selectExpr("*", f"{ranks_sql} AS ranks")
    )
    state_columns = ["n_rows", "n_values", "low", "high", "size", "below"]
    resolved_dfs = []
    while True:
        ranges_df = materialise(
            histogram_df.selectExpr(
                *keys,
                *state_columns,
                "filter(ranks, r -> r >= below AND r < below + size) AS ranks",
            ).filter("if(low IS NULL, n_values = 0, size(ranks) > 0)")
        )
        resolved_dfs.append(
            ranges_df.filter("low <=> high").selectExpr(
                *keys, "n_rows", "n_values", "ranks", "low AS value"
            )
        )
        if ranges_df.filter("low < high").isEmpty():
            result_df = reduce(DataFrame.union, resolved_dfs)
            return result_df.coalesce(1) if ranges_df.isLocal() else result_df
        histogram_df = _refine_histogram(
            values_df,
            keys,
            broadcast_if_small(ranges_df).filter("low < high"),
            agg_exprs,
        )


def _refine_histogram(
    values_df: DataFrame, keys: Sequence[str], ranges_df: DataFrame, agg_exprs: list
) -> DataFrame:
    """Split each range into finer buckets and count the values in each.

    Every value probes the join, so the join key is a single integer hash of the group keys. The keys
    themselves are compared only to rule out hash collisions.
    """
    hashes_match = " = ".join(
        f"xxhash64({', '.join(f'{alias}.{key}' for key in keys)})" for alias in "vr"
    )
    keys_match = " AND ".join(f"v.{key} <=> r.{key}" for key in keys)
    join_condition = (
        f"{hashes_match} AND value >= low AND value <= if({keys_match}, high, NULL)"
    )
    bucket_sql = f"if(size <= {VALUE_BY_VALUE_ROWS}, value, floor((value - low) / (high - low) * {_BUCKETS_PER_RANGE})) AS cell"
    window = (
        f"PARTITION BY {', '.join(keys)}, start ORDER BY cell ROWS UNBOUNDED PRECEDING"
    )
    return (
        values_df.alias("v")
        .join(ranges_df.alias("r"), expr(join_condition))
        .groupBy(
            *(f"r.{key}" for key in keys),
            "n_rows",
            "n_values",
            "ranks",
            expr("below AS start"),
            expr(bucket_sql),
        )
        .agg(*agg_exprs)
        .selectExpr("*", f"start + sum(size) OVER ({window}) - size AS below")
    )


def unpivot_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns into ``slot`` (the column's position) and ``value`` (null if missing)."""
    values_sql = ", ".join(finite_or_null(quote_identifier(name)) for name in columns)
    return df.selectExpr(
        *map(quote_identifier, by), f"posexplode(array({values_sql})) AS (slot, value)"
    )


def bracketing_ranks_sql(probabilities: Sequence[float], count: str) -> str:
    """Return a SQL array of the floor and ceiling ranks for each quantile of ``count`` values."""
    positions = [
        f"{to_sql_literal(probability)} * ({count} - 1)"
        for probability in probabilities
    ]
    return f"array({', '.join(f'floor({position}), ceil({position})' for position in positions)})"


def quantiles(
    df: DataFrame, specs: Mapping[str, tuple[str, float]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles, skipping missing values.

    ``specs`` maps each output column to an input column and a probability. The result has one
    row per group, or a single row without ``by``. A quantile is null when there are no values.
    """
    columns = list(dict.fromkeys(column for column, _ in specs.values()))
    rank_exprs = (
        bracketing_ranks_sql(
            [p for name, p in specs.values() if name == column], "n_values"
        )
        for column in columns
    )
    order_stats_df = order_statistics(
        unpivot_values(df, columns, by),
        [*by, "slot"],
        f"array({', '.join(rank_exprs)})[slot]",
    )

    def build_interpolation_sql(column: str, probability: float) -> str:
        slot_filter = f"slot = {columns.index(column)}"
        position = f"{to_sql_literal(probability)} * (n_values - 1)"
        lower, upper = (
            f"max(value) FILTER (WHERE {slot_filter} AND array_contains(ranks, {round_fn}({position})))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * max({position} - floor({position})) FILTER (WHERE {slot_filter})"

    return order_stats_df.groupBy(*by).agg(
        *(
            expr(f"{build_interpolation_sql(*spec)} AS {quote_identifier(name)}")
            for name, spec in specs.items()
        )
    )
