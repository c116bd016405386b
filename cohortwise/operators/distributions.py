"""Aggregations for distribution charts: box plots, histograms, density curves and correlations."""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortwise.functions.sql import (
    clamp,
    finite_or_null,
    to_sql_literal,
    quote_identifier,
)
from cohortwise.operators.points import count_duplicates
from cohortwise.operators.quantiles import quantiles, unpivot_values
from cohortwise.runtime import (
    broadcast_if_small,
    run_concurrently,
    materialise,
    choose_partition_count,
)

# Treat a value this close to an outlier fence or bin edge as equal to it, to absorb floating-point error.
_TOLERANCE = 1e-9

# Each value is exploded to one row per grid point, so tasks need far fewer values than a normal shuffle partition.
_VALUES_PER_TASK = 500_000


def box_stats(
    members: DataFrame, features: Sequence[str], whisker: float = 1.5
) -> DataFrame:
    """Compute quartiles, whiskers and counts of outliers beyond the Tukey fences for each cluster and feature."""
    keys = ["cluster", "slot"]
    values = unpivot_values(members, features, ["cluster"]).filter("value IS NOT NULL")
    fence_offset = (
        f"({to_sql_literal(whisker)} * (q3 - q1) + {to_sql_literal(_TOLERANCE)})"
    )
    fences = _compute_value_quantiles(
        values, keys, q1=0.25, median_value=0.5, q3=0.75
    ).selectExpr("*", f"q1 - {fence_offset} AS low", f"q3 + {fence_offset} AS high")
    stat_exprs = {
        "n_values": "count(*)",
        "q1": "q1",
        "median_value": "median_value",
        "q3": "q3",
        "whisker_low": "least(min(value) FILTER (WHERE value >= low), q1)",
        "whisker_high": "greatest(max(value) FILTER (WHERE value <= high), q3)",
        "n_low_outliers": "count_if(value < low)",
        "n_high_outliers": "count_if(value > high)",
    }
    return (
        values.join(broadcast_if_small(fences), keys)
        .groupBy(*keys, "q1", "median_value", "q3")
        .agg(
            *(
                expr(f"{sql} AS {name}")
                for name, sql in stat_exprs.items()
                if sql != name
            )
        )
        .selectExpr(
            "cluster", f"{to_sql_literal(features)}[slot] AS feature", *stat_exprs
        )
    )


def compute_histograms(
    df: DataFrame, measures: Sequence[str], bins: int = 50
) -> DataFrame:
    """Compute each measure's mean, median and equal-width histogram from min to max, including empty bins."""
    values = unpivot_values(df, measures).filter("value IS NOT NULL")
    stats = _compute_summary_stats(values, ["slot"])
    bin_expr = f"coalesce(floor(try_divide({bins} * (value - low), high - low) + {to_sql_literal(_TOLERANCE)}), 0)"
    with_stats = values.join(broadcast_if_small(stats), "slot")
    binned = with_stats.selectExpr("slot", f"int(least({bin_expr}, {bins - 1})) AS bin")
    return (
        stats.selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin")
        .join(count_duplicates(binned, ["slot", "bin"]), ["slot", "bin"], "left")
        .selectExpr(
            f"{to_sql_literal(measures)}[slot] AS measure",
            "bin",
            f"low + bin * (high - low) / {bins} AS lower_edge",
            f"low + (bin + 1) * (high - low) / {bins} AS upper_edge",
            "coalesce(weight, 0) AS n_customers",
            "mean_value",
            "median_value",
        )
    )


def density_curves(
    df: DataFrame, features: Sequence[str], by: Sequence[str], points: int = 100
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per group and feature on an evenly spaced grid from min to max.

    The bandwidth follows Scott's rule. The density is null if all values are equal.
    """
    keys = [*by, "slot"]
    values = unpivot_values(df, features, by).filter("value IS NOT NULL")
    curves = materialise(
        _compute_summary_stats(values, keys).selectExpr(
            "*",
            "monotonically_increasing_id() AS curve",
            "if(low < high, deviation * pow(n_values, -0.2D), NULL) AS bandwidth",
        )
    )
    n_values = curves.coalesce(1).selectExpr("coalesce(sum(n_values), 0)").first()[0]
    grid_expr = f"explode(sequence(0, {points - 1})) AS point"
    x = f"(low + point * (high - low) / {points - 1})"
    kernel_sums = (
        count_duplicates(values, [*keys, "value"])
        .repartition(
            choose_partition_count(df.sparkSession, n_values, _VALUES_PER_TASK)
        )
        .join(broadcast_if_small(curves), keys)
        .selectExpr("curve", "value", "weight", "low", "high", "bandwidth", grid_expr)
        .groupBy("curve", "point")
        .agg(
            expr(
                f"sum(weight * exp(-0.5D * pow(try_divide({x} - value, bandwidth), 2D))) AS mass"
            )
        )
    )
    return (
        curves.selectExpr("*", grid_expr)
        .join(kernel_sums, ["curve", "point"])
        .selectExpr(
            *map(quote_identifier, by),
            f"{to_sql_literal(features)}[slot] AS feature",
            "point",
            f"{x} AS x",
            f"try_divide(mass, n_values * bandwidth * {to_sql_literal(math.sqrt(2 * math.pi))}) AS density",
            "n_values",
            "mean_value",
            "median_value",
        )
    )


def feature_correlations(members: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each cluster's Pearson correlation matrix using pairwise-complete observations.

    A correlation is null if either feature is constant across those observations.
    """
    pairs = list(combinations_with_replacement(features, 2))
    cleaned = members.selectExpr(
        "cluster",
        *(
            f"{finite_or_null(quote_identifier(name))} AS {quote_identifier(name)}"
            for name in features
        ),
    )
    stack_args = ", ".join(
        f"{pair_id}, {quote_identifier(a)}, {quote_identifier(b)}"
        for pair_id, (a, b) in enumerate(pairs)
    )
    both_vary = " AND ".join(
        f"min({x}) < max({x})" for x in ("nvl2(b, a, NULL)", "nvl2(a, b, NULL)")
    )
    feature_a, feature_b = (f"{to_sql_literal(names)}[pair]" for names in zip(*pairs))
    return (
        cleaned.selectExpr(
            "cluster", f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)"
        )
        .groupBy("cluster", "pair")
        .agg(
            expr("regr_count(a, b) AS n_pairs"),
            expr(
                f"try_divide(if({both_vary}, regr_sxy(a, b), NULL), sqrt(regr_sxx(a, b)) * sqrt(regr_syy(a, b))) r"
            ),
        )
        .selectExpr(
            "cluster",
            f"""inline(array_distinct(array(struct({feature_a}, {feature_b}), struct({feature_b}, {feature_a}))))
                AS (feature_a, feature_b)""",
            "n_pairs",
            f"if({feature_a} = {feature_b} AND r IS NOT NULL, 1D, {clamp('r', -1.0, 1.0)}) AS correlation",
        )
    )


def _compute_value_quantiles(
    values: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    group_keys = ["_slot" if key == "slot" else key for key in keys]
    quantile_specs = {
        name: ("value", probability) for name, probability in probabilities.items()
    }
    return quantiles(
        values.withColumnRenamed("slot", "_slot"), quantile_specs, group_keys
    ).withColumnRenamed("_slot", "slot")


def _compute_summary_stats(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    moments = values.groupBy(*keys).agg(
        expr("count(*) AS n_values"),
        expr("min(value) AS low"),
        expr("max(value) AS high"),
        expr("avg(value) AS mean_value"),
        expr("stddev_samp(value) AS deviation"),
    )
    moments, medians = run_concurrently(
        values.sparkSession,
        lambda: broadcast_if_small(moments),
        lambda: _compute_value_quantiles(values, keys, median_value=0.5),
    )
    return materialise(medians.join(moments, list(keys)))
