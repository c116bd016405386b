"""Reports and metrics for reviewing a segmentation, built on per-customer diagnostics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, desc

from cohortwise.columns import CUSTOMER_ID, CLTV_COLUMN
from cohortwise.functions.sql import band, to_sql_literal
from cohortwise.operators.ranking import top_per_group, with_row_number

# Band labels with their inclusive lower bounds; the first label covers values below the lowest bound.
DISTANCE_BANDS = "core", ((1, "normal"), (2, "peripheral"), (3, "outlier"))
RATIO_BANDS = "very_low", ((1.5, "low"), (2, "moderate"), (3, "high"))
SILHOUETTE_BANDS = "misclassified", (
    (0, "poor"),
    (0.3, "fair"),
    (0.5, "good"),
    (0.7, "excellent"),
)
QUALITY_RATINGS = "Poor", ((0.1, "Fair"), (0.3, "Good"), (0.5, "Excellent"))

# Single-letter codes for the dimensions of a dashboard slice.
SLICE_DIMENSIONS = {"c": "cluster", "s": "customer_segment", "p": "customer_portfolio"}


def rank_marginal_members(
    diagnostics_df: DataFrame, high_value_threshold: float = 500_000
) -> DataFrame:
    """Return marginal members by ascending silhouette, with ``is_high_value`` and a 1-based ``review_rank``."""
    is_high_value = f"coalesce({CLTV_COLUMN} > {to_sql_literal(high_value_threshold)}, false) AS is_high_value"
    marginal_df = diagnostics_df.filter("is_marginal").selectExpr("*", is_high_value)
    return with_row_number(
        marginal_df, "review_rank", order=["silhouette_score", CUSTOMER_ID]
    )


def with_fit_bands(
    diagnostics_df: DataFrame, min_ratio: float = 1.5, min_silhouette: float = 0.2
) -> DataFrame:
    """Add ``confidence_ratio``, band labels and a marginal flag based on fixed thresholds.

    The ratio is the distance to the nearest other cluster divided by the distance to the assigned one.
    A member exactly at its centre has a null ratio and is treated as high confidence.
    """
    return diagnostics_df.selectExpr(
        "*",
        "try_divide(dist_nearest_other, dist_assigned) AS confidence_ratio",
        f"{band('dist_assigned', *DISTANCE_BANDS)} AS distance_band",
        f"""{band("coalesce(confidence_ratio, double('inf'))", *RATIO_BANDS)} AS ratio_band""",
        f"{band('silhouette_score', *SILHOUETTE_BANDS)} AS silhouette_band",
        f"""coalesce(confidence_ratio < {to_sql_literal(min_ratio)} OR silhouette_score < {to_sql_literal(min_silhouette)}, false)
            AS is_marginal_fixed""",
    )


def slice_kpis(
    diagnostics_df: DataFrame, dimensions: Mapping[str, str] = SLICE_DIMENSIONS
) -> DataFrame:
    """Compute dashboard KPIs for every non-empty slice across all subsets of the dimensions.

    Rows are pre-aggregated to the finest grain so that the cube does not replicate each member per grouping set.
    """
    measures = {
        "avg_distance": "dist_assigned",
        "avg_margin": "margin_r",
        "avg_confidence": "confidence_prob",
        "avg_silhouette": "silhouette_score",
        "marginal_pct": "if(is_marginal, 100, 0)",
    }
    codes_sql = ", ".join(
        f"if(grouping({name}) = 0, {to_sql_literal(code)}, '')"
        for code, name in dimensions.items()
    )
    return (
        diagnostics_df.groupBy(*dimensions.values())
        .agg(
            F.expr("count(*) AS size"),
            *(F.expr(f"sum({expr}) AS sum_{name}") for name, expr in measures.items()),
        )
        .cube(*dimensions.values())
        .agg(
            F.expr(f"concat({codes_sql}) AS letters"),
            F.expr("sum(size) AS n_customers"),
            *(F.expr(f"sum(sum_{name}) / sum(size) AS {name}") for name in measures),
        )
        .selectExpr(
            "if(letters = '', 'all', letters) AS sliced_by",
            *dimensions.values(),
            "n_customers",
            *measures,
            f"{band('coalesce(avg_silhouette, 0)', *QUALITY_RATINGS)} AS quality",
        )
    )


def confidence_quadrants(
    assignments_df: DataFrame, min_confidence: float = 0.6
) -> DataFrame:
    """Add ``quadrant``, based on whether confidence meets the threshold and whether distance is above average."""
    is_above_mean_distance = f"dist_assigned > {to_sql_literal(assignments_df.agg(avg('dist_assigned')).first()[0])}"
    return assignments_df.selectExpr(
        "*",
        f"""if(confidence_prob >= {to_sql_literal(min_confidence)},
               if({is_above_mean_distance}, 'distinct_outlier', 'ideal'), if({is_above_mean_distance}, 'misclassified', 'boundary')) AS quadrant""",
    )


def top_customers(
    members_df: DataFrame, by: Sequence[str], count: int = 10
) -> DataFrame:
    """Return each group's top members by customer lifetime value, with their ``value_rank``."""
    with_cltv_df = members_df.filter(f"{CLTV_COLUMN} IS NOT NULL")
    return top_per_group(
        with_cltv_df, count, "value_rank", [desc(CLTV_COLUMN), asc(CUSTOMER_ID)], by
    )


def farthest_members(distances_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the members farthest from each cluster's centre; those closer to another are 'boundary' cases."""
    order = [desc("dist_assigned"), asc(CUSTOMER_ID)]
    farthest_df = top_per_group(
        distances_df, count, "distance_rank", order, ["cluster"]
    )
    return farthest_df.selectExpr(
        "*", "if(margin_r < 0, 'boundary', 'outlier') AS case_type"
    )


def find_customers(diagnostics_df: DataFrame, search_text: str) -> DataFrame:
    """Return members whose name contains ``search_text`` (case-insensitive), with a five-line ``detail`` column."""
    metric_columns = {
        "Distance": "dist_assigned",
        "Confidence": "confidence_prob",
        "Margin": "margin_r",
    }
    line_exprs = [
        "concat('Customer: ', client_name)",
        "concat('Cluster: ', cluster)",
        *(
            f"concat('{label}: ', coalesce(string(try_cast({name} AS decimal(38, 2))), format_string('%.2f', {name})))"
            for label, name in metric_columns.items()
        ),
    ]
    matches_df = diagnostics_df.filter(
        f"contains(lower(client_name), lower({to_sql_literal(search_text)}))"
    )
    return matches_df.selectExpr(
        "*", f"concat_ws(chr(10), {', '.join(line_exprs)}) AS detail"
    )


def cluster_tightness(assignments_df: DataFrame) -> DataFrame:
    """Rank the clusters from loosest to tightest by their members' mean distance to the centre."""
    return (
        assignments_df.groupBy("cluster")
        .agg(
            F.expr("count(*) AS n_customers"),
            F.expr("avg(dist_assigned) AS mean_distance"),
            F.expr("stddev_samp(dist_assigned) AS std_distance"),
            F.expr("avg(confidence_prob) AS mean_confidence"),
        )
        .selectExpr(
            "*",
            "row_number() OVER (ORDER BY mean_distance DESC, cluster) AS looseness_rank",
        )
    )


def cluster_adjacency(distances_df: DataFrame) -> DataFrame:
    """Count each cluster's members by their nearest other cluster, with the mean gap between the two distances."""
    return (
        distances_df.groupBy("cluster", "nearest_other_cluster")
        .agg(F.expr("count(*) AS n_customers"), F.expr("avg(gap_euclid) AS mean_gap"))
        .selectExpr(
            "cluster",
            "nearest_other_cluster",
            "n_customers",
            "n_customers / sum(n_customers) OVER (PARTITION BY cluster) AS share_of_cluster",
            "mean_gap",
        )
    )
