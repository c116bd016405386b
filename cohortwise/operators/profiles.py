"""Cluster profiles computed from the raw columns: sizes, summary statistics, financial metrics and names.

Inputs are members, that is, customers with a ``cluster``. Missing numeric values are ignored, and noise is
profiled like any other cluster. Window functions here run over one row per cluster, never over customers.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortwise.columns import (
    CATEGORICAL_COLUMNS,
    EXPLANATORY_COLUMNS,
    FEATURES,
    PRODUCT_COUNT_COLUMN,
    TENURE_COLUMN,
    CLTV_COLUMN,
)
from cohortwise.functions.sql import (
    finite_or_null,
    is_in,
    is_yes,
    to_sql_literal,
    quote_identifier,
)
from cohortwise.operators.points import count_duplicates
from cohortwise.operators.quantiles import quantiles
from cohortwise.runtime import (
    broadcast_if_small,
    collect_bounded,
    run_concurrently,
    materialise,
)


def cluster_sizes(assignments: DataFrame) -> dict[int, int]:
    """Count the rows of each cluster."""
    sizes = collect_bounded(count_duplicates(assignments, ["cluster"]), "clusters")
    return dict(zip(sizes["cluster"].to_pylist(), sizes["weight"].to_pylist()))


def cluster_means(
    members: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each cluster's ``n_customers``, its ``share`` of its ``by`` group and ``mean_<column>``.

    If the product count column is present, ``product_index`` is its cluster mean divided by its group mean.
    """
    window = (
        f"OVER (PARTITION BY {', '.join(map(quote_identifier, by))})"
        if by
        else "OVER ()"
    )
    means = {
        f"mean_{name}": f"avg({finite_or_null(quote_identifier(name))})"
        for name in columns
    }
    agg_exprs = {"n_customers": "count(*)", **means}
    select_exprs = [
        "n_customers",
        f"n_customers / sum(n_customers) {window} AS share",
        *map(quote_identifier, means),
    ]
    if PRODUCT_COUNT_COLUMN in members.columns:
        agg_exprs |= {
            "_products": f"sum({finite_or_null(PRODUCT_COUNT_COLUMN)})",
            "_holders": f"count({finite_or_null(PRODUCT_COUNT_COLUMN)})",
        }
        group_mean = f"try_divide(sum(_products) {window}, sum(_holders) {window})"
        select_exprs.append(
            f"try_divide(try_divide(_products, _holders), {group_mean}) AS product_index"
        )
    agg_df = members.groupBy(*by, "cluster").agg(
        *(expr(f"{sql} AS {quote_identifier(name)}") for name, sql in agg_exprs.items())
    )
    return agg_df.selectExpr(*map(quote_identifier, by), "cluster", *select_exprs)


def group_modes(
    members: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute each group's ``mode_<column>``: the most frequent non-null string, taking the smallest on ties."""
    string_exprs = ", ".join(f"string({quote_identifier(name)})" for name in columns)
    unpivoted_df = members.selectExpr(
        *map(quote_identifier, by), f"posexplode(array({string_exprs})) AS (slot, text)"
    )
    mode_template = "min(struct(-weight AS rank, text)) FILTER (WHERE slot = {} AND text IS NOT NULL).text"
    return (
        count_duplicates(unpivoted_df, [*by, "slot", "text"])
        .groupBy(*by)
        .agg(
            *(
                expr(f"{mode_template.format(i)} AS {quote_identifier(f'mode_{name}')}")
                for i, name in enumerate(columns)
            )
        )
    )


def cluster_profiles(
    members: DataFrame,
    features: Sequence[str] = FEATURES,
    explanatory_columns: Sequence[str] = EXPLANATORY_COLUMNS,
    categorical_columns: Sequence[str] = CATEGORICAL_COLUMNS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Profile each cluster: its size, the median and mean of each feature, and a summary of each explanatory column.

    Explanatory columns in ``categorical_columns`` are summarised by their mode and the others by their mean.
    """
    keys = [*by, "cluster"]
    explanatory_columns = [name for name in explanatory_columns if name not in features]
    mode_columns = [name for name in explanatory_columns if name in categorical_columns]
    mean_columns = [
        *features,
        *(name for name in explanatory_columns if name not in mode_columns),
    ]
    jobs = [
        lambda: quantiles(
            members, {f"median_{name}": (name, 0.5) for name in features}, keys
        ),
        lambda: materialise(cluster_means(members, mean_columns, by)),
    ]
    if mode_columns:
        jobs.append(lambda: materialise(group_modes(members, mode_columns, keys)))
    profile = reduce(
        lambda left, right: left.join(right, keys),
        run_concurrently(members.sparkSession, *jobs),
    )
    output_columns = [
        *keys,
        "n_customers",
        "share",
        *(f"{stat}_{name}" for name in features for stat in ("median", "mean")),
        *(
            f"mode_{name}" if name in mode_columns else f"mean_{name}"
            for name in explanatory_columns
        ),
        *(["product_index"] if PRODUCT_COUNT_COLUMN in members.columns else []),
    ]
    return profile.selectExpr(*map(quote_identifier, output_columns))


def normalise_profiles(
    profile: DataFrame,
    metrics: Mapping[str, str],
    clusters: Sequence[int] | None = None,
) -> DataFrame:
    """Min-max scale each metric (a name mapped to its column) to [0, 1] across the selected clusters.

    A metric that is constant across those clusters has a null ``scaled_value``.
    """
    selected_df = (
        profile if clusters is None else profile.filter(is_in("cluster", clusters))
    )
    stack_args = ", ".join(
        f"{to_sql_literal(name)}, {quote_identifier(source)}"
        for name, source in metrics.items()
    )
    min_expr, max_expr = (
        f"{agg}(raw_value) OVER (PARTITION BY metric)" for agg in ("min", "max")
    )
    return selected_df.selectExpr(
        "cluster", f"stack({len(metrics)}, {stack_args}) AS (metric, raw_value)"
    ).selectExpr(
        "*",
        f"try_divide(raw_value - {min_expr}, {max_expr} - {min_expr}) AS scaled_value",
    )


def rank_clusters(means: DataFrame) -> DataFrame:
    """Rank and band the clusters of :func:`cluster_means` by size, value, cross-selling and tenure."""
    rank_columns = {
        "size": "n_customers",
        "value": "mean_cltv",
        "index": "product_index",
        "tenure": "mean_tenure",
    }
    metric_exprs = [
        f"mean_{CLTV_COLUMN} AS mean_cltv",
        "product_index",
        f"mean_{TENURE_COLUMN} AS mean_tenure",
    ]
    return means.selectExpr(
        "cluster", "n_customers", "share", *metric_exprs
    ).selectExpr(
        "*",
        *(
            f"row_number() OVER (ORDER BY {sort_key} DESC NULLS LAST, cluster) AS {name}_rank"
            for name, sort_key in rank_columns.items()
        ),
        """CASE WHEN mean_cltv > 50000 THEN 'high' WHEN mean_cltv > 10000 THEN 'mid'
                WHEN mean_cltv < 0 THEN 'negative' ELSE 'base' END AS value_band""",
        "CASE WHEN product_index > 2 THEN 'high' WHEN product_index > 1 THEN 'mid' ELSE 'base' END AS index_band",
        "CASE WHEN mean_tenure > 10 THEN 'high' WHEN mean_tenure > 5 THEN 'mid' ELSE 'base' END AS tenure_band",
    )


def cluster_economics(members: DataFrame) -> DataFrame:
    """Compute each cluster's active customer percentage, total CLTV and GWP, and loss ratio against plan.

    The loss ratio is total claims divided by total earned premium. A mean of per-customer ratios
    would be skewed by customers with near-zero premium.
    """
    claims = finite_or_null("clm_inc_full")
    earned_premium = finite_or_null("gep_fin_full")
    non_null_filter = (
        f"FILTER (WHERE {claims} IS NOT NULL AND {earned_premium} IS NOT NULL)"
    )
    return (
        members.groupBy("cluster")
        .agg(
            expr("count(*) AS n_customers"),
            expr(
                f"100D * count_if({is_yes('active_customer')}) / count(*) AS active_pct"
            ),
            expr(f"sum({finite_or_null(CLTV_COLUMN)}) AS total_cltv"),
            expr(f"sum({finite_or_null('current_gwp')}) AS total_gwp"),
            expr(
                f"try_divide(sum({claims}) {non_null_filter}, sum({earned_premium}) {non_null_filter}) AS loss_ratio"
            ),
            expr(
                f"avg({finite_or_null('weighted_plan_loss_ratio')}) AS plan_loss_ratio"
            ),
        )
        .selectExpr("*", "coalesce(loss_ratio > plan_loss_ratio, false) AS over_plan")
    )


def with_cluster_names(df: DataFrame, names_df: DataFrame | None) -> DataFrame:
    """Add ``cluster_label`` from a lookup table, and ``cluster_display``: 'C3 - Label', or 'C3' if unlabelled."""
    if names_df is None:
        labelled = df.selectExpr("*", "string(NULL) AS cluster_label")
    else:
        labels = names_df.selectExpr(
            "cluster", "nullif(cluster_label, '') AS cluster_label"
        )
        labelled = df.join(broadcast_if_small(labels), "cluster", "left")
    return labelled.selectExpr(
        *map(quote_identifier, df.columns),
        "cluster_label",
        "concat_ws(' - ', concat('C', cluster), cluster_label) AS cluster_display",
    )
