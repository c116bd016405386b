"""Deterministic sampling based on a seed and row keys, independent of partitioning and row order."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cohortwise.functions.sql import (
    to_sql_literal,
    lookup_expr,
    quote_identifier,
    random_fraction,
    random_key,
    without_codegen,
)
from cohortwise.operators.rows import take_first_rows
from cohortwise.runtime import broadcast_if_small, materialise

# Each cluster's histogram of random keys has 2^14 buckets.
_BUCKET_BITS = 14

# Inline thresholds in the query plan for up to this many clusters; otherwise use a join.
_MAX_INLINE_CLUSTERS = 200


def sample_exact(
    df: DataFrame, count: int, keys: Sequence[str], seed: int
) -> DataFrame:
    """Sample exactly ``count`` rows uniformly without replacement, or all rows if there are fewer."""
    keyed_df = df.selectExpr("*", f"{random_key(seed, *keys)} AS _draw")
    return take_first_rows(keyed_df, count, ["_draw", *keys]).drop("_draw", "row_no")


def allocate_test_quotas(sizes: DataFrame, test_fraction: float) -> DataFrame:
    """Return a test set ``quota`` per ``cluster``, proportional to ``size``.

    Allocates ceil(test_fraction * total rows) rows using the largest remainder method.
    """
    numerator, denominator = Fraction(str(test_fraction)).as_integer_ratio()
    to_decimal = "cast({} AS decimal(19, 0))".format
    remainder_rank_expr = (
        "row_number() OVER (PARTITION BY 0 ORDER BY claim % total DESC, cluster)"
    )
    return (
        sizes.selectExpr("*", "sum(size) OVER (PARTITION BY 0) AS total")
        .selectExpr(
            "*",
            f"({to_decimal('total')} * {numerator} + {denominator - 1}) DIV {denominator} AS places",
        )
        .selectExpr(
            "*",
            f"{to_decimal('places')} * size AS claim",
            f"{to_decimal('places')} * size DIV total AS sure",
        )
        .selectExpr(
            "cluster",
            f"sure + int({remainder_rank_expr} <= places - sum(sure) OVER (PARTITION BY 0)) AS quota",
        )
    )


def stratified_split(
    labelled_df: DataFrame,
    keys: Sequence[str],
    test_fraction: float = 0.25,
    seed: int = 42,
) -> DataFrame:
    """Add a ``split`` column ('train' or 'test'), stratified by cluster with exact test quotas.

    Each cluster's test rows are those with the smallest random keys. A histogram of the keys locates the
    threshold, so only one bucket per cluster is sorted. Rows are then compared with the materialised thresholds.
    """
    random_key_expr = random_key(seed, *keys)
    keyed_df = labelled_df.selectExpr(
        "*",
        f"{random_key_expr} AS _draw",
        f"shiftright({random_key_expr}, {64 - _BUCKET_BITS}) AS _bucket",
    )
    histogram_df = (
        keyed_df.groupBy("cluster", "_bucket")
        .agg(expr("count(*) AS size"))
        .repartition("cluster")
    )
    quotas_df = allocate_test_quotas(
        histogram_df.groupBy("cluster").agg(expr("sum(size) AS size")), test_fraction
    )
    threshold_buckets_df = (
        histogram_df.join(quotas_df, "cluster")
        .selectExpr(
            "*",
            "quota - (sum(size) OVER (PARTITION BY cluster ORDER BY _bucket) - size) AS _places",
        )
        .filter("_places BETWEEN 1 AND size")
    )
    thresholds_df = materialise(
        keyed_df.select("cluster", "_bucket", "_draw")
        .join(broadcast_if_small(threshold_buckets_df), ["cluster", "_bucket"])
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY cluster ORDER BY _draw) AS _place"
        )
        .filter("_place = _places")
        .selectExpr("cluster", "_draw AS _last_draw")
    )
    if (
        thresholds_df.isLocal()
        and len(threshold_rows := thresholds_df.collect()) <= _MAX_INLINE_CLUSTERS
    ):
        keyed_df = keyed_df.selectExpr(
            "*", f"{lookup_expr('cluster', dict(threshold_rows))} AS _last_draw"
        )
    else:
        keyed_df = keyed_df.join(
            broadcast(thresholds_df) if thresholds_df.isLocal() else thresholds_df,
            "cluster",
            "left",
        )
    return keyed_df.selectExpr(
        *map(quote_identifier, labelled_df.columns),
        "if(_draw <= _last_draw, 'test', 'train') AS split",
    )


def with_bootstrap_weights(
    df: DataFrame, weight_columns: Sequence[str], keys: Sequence[str], seed: int
) -> DataFrame:
    """Add one weight column per bootstrap resample, holding the number of times each row is sampled.

    Weights are independent Poisson(1) draws, which approximate sampling with replacement on large datasets.
    """
    poisson_cdf = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(16)))
    input_columns = [quote_identifier(name) for name in df.columns]
    uniform_df = df.selectExpr(
        *input_columns,
        *(
            f"{random_fraction(seed + offset, *keys)} AS {name}"
            for offset, name in enumerate(weight_columns)
        ),
    )

    def build_weight_expr(name: str) -> str:
        cases = " ".join(
            f"WHEN {name} < {to_sql_literal(bound)} THEN {k}"
            for k, bound in enumerate(poisson_cdf)
        )
        return (
            without_codegen(f"CASE {cases} ELSE {len(poisson_cdf)} END") + f" AS {name}"
        )

    return uniform_df.selectExpr(
        *input_columns, *map(build_weight_expr, weight_columns)
    )
