"""Agreement metrics for two labellings of the same customers, all derived from their contingency table."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from cohortwise.columns import NOISE_LABEL
from cohortwise.functions.sql import to_sql_literal, percent, quote_identifier
from cohortwise.operators.points import count_duplicates
from cohortwise.runtime import broadcast_if_small, materialise


def pivot_assignments(
    assignments: DataFrame,
    key_col: str,
    run_col: str,
    runs: Sequence[str],
    output_cols: Sequence[str],
) -> DataFrame:
    """Pivot to one row per customer, with its cluster for each of ``runs`` in ``output_cols`` (null if absent)."""
    label_template = "max(if({by} = {run}, cluster, NULL)) AS {name}"
    label_exprs = (
        expr(
            label_template.format(
                by=quote_identifier(run_col), run=to_sql_literal(run), name=name
            )
        )
        for run, name in zip(runs, output_cols)
    )
    return (
        assignments.filter(col(run_col).isin(list(runs)))
        .groupBy(key_col)
        .agg(*label_exprs)
    )


def compare_runs(assignments: DataFrame, key_col: str, run_col: str) -> DataFrame:
    """Score each pair of runs (``run_a``, ``run_b``) that share customers; see :func:`compute_agreement_scores`.

    Pairs are generated from the runs each customer appears in, once per distinct combination of labels.
    """
    labels_expr = expr(
        f"sort_array(collect_list(struct({quote_identifier(run_col)} AS run, cluster))) AS labels"
    )
    counts = (
        count_duplicates(assignments.groupBy(key_col).agg(labels_expr), ["labels"])
        .selectExpr("*", "posexplode(labels) AS (place, second)")
        .selectExpr("weight", "second", "explode(slice(labels, 1, place)) AS first")
        .withColumn("pair", expr("struct(first.run AS run_a, second.run AS run_b)"))
        .groupBy("pair", expr("first.cluster AS a"), expr("second.cluster AS b"))
        .agg(expr("sum(weight) AS n"))
    )
    return compute_agreement_scores(materialise(counts)).select(
        "pair.*", "n_common", "adjusted_rand", "adjusted_mutual_info"
    )


def match_clusters(
    assignments: DataFrame, key_col: str, run_col: str, base_run: str
) -> DataFrame:
    """Match each cluster of the other runs to the ``base_cluster`` in ``base_run`` with the highest overlap.

    Overlap is the ``jaccard`` index over the customers assigned in both runs, with ties broken by lowest cluster id.
    ``is_match`` flags mutual best matches. Noise points count towards cluster sizes, but noise is never matched.
    """
    other_labels = assignments.filter(col(run_col) != base_run).select(
        key_col, col(run_col).alias("pair"), col("cluster").alias("a")
    )
    base_labels = assignments.filter(col(run_col) == base_run).select(
        key_col, col("cluster").alias("b")
    )
    counts = materialise(
        other_labels.join(base_labels, key_col, "left")
        .groupBy("pair", "a", "b")
        .agg(expr("count(*) AS n"))
    )
    best_matches = (
        with_margins(counts.filter("b IS NOT NULL"))
        .filter(f"a != {NOISE_LABEL} AND b != {NOISE_LABEL}")
        .selectExpr("*", "n / (n_a + n_b - n) AS jaccard")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY pair, a ORDER BY jaccard DESC, b) = 1 AS is_best",
            "row_number() OVER (PARTITION BY pair, b ORDER BY jaccard DESC, a) = 1 AS is_match",
        )
        .filter("is_best")
    )
    clusters = counts.filter(f"a != {NOISE_LABEL}").select("pair", "a").distinct()
    return clusters.join(best_matches, ["pair", "a"], "left").selectExpr(
        f"pair AS {quote_identifier(run_col)}",
        "a AS cluster",
        "b AS base_cluster",
        "coalesce(n, 0) AS n_shared",
        "coalesce(jaccard, 0D) AS jaccard",
        "coalesce(is_match, false) AS is_match",
    )


def build_contingency_table(
    labels: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Count customers (``n``) by labels ``a`` and ``b`` for each ``pair`` of label columns, indexed from 0."""
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))
    pair_indices = to_sql_literal(
        [[columns.index(name) for name in pair] for pair in pairs]
    )
    return materialise(
        count_duplicates(labels, columns)
        .selectExpr(
            "weight", f"array({', '.join(map(quote_identifier, columns))}) AS labels"
        )
        .selectExpr("*", f"posexplode({pair_indices}) AS (pair, sides)")
        .selectExpr("weight", "pair", "labels[sides[0]] AS a", "labels[sides[1]] AS b")
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("pair", "a", "b")
        .agg(expr("sum(weight) AS n"))
    )


def with_margins(counts: DataFrame) -> DataFrame:
    """Add marginal totals to a contingency table: cluster sizes ``n_a`` and ``n_b``, and the pair's ``total``."""
    totals = counts.groupBy("pair").agg(expr("sum(n) AS total"))
    margin_exprs = (
        f"sum(n) OVER (PARTITION BY pair, {side}) AS n_{side}" for side in "ab"
    )
    return counts.join(broadcast_if_small(totals), "pair").selectExpr(
        "*", *margin_exprs
    )


def compute_agreement_scores(counts: DataFrame) -> DataFrame:
    """Compute ``n_common``, ``adjusted_rand`` and ``adjusted_mutual_info`` per pair. Identical clusterings score 1."""
    observed = (
        with_margins(counts)
        .groupBy("pair", "total")
        .agg(
            expr("every(n = n_a AND n = n_b) AS equal"),
            expr("sum(n * (n - 1D)) AS together"),
            expr("sum(n * (n_a - 1D)) AS together_a"),
            expr("sum(n * (n_b - 1D)) AS together_b"),
            expr("sum(n / total * ln(n / n_a * total / n_b)) AS information"),
            expr("sum(n / total * (ln(total / n_a) + ln(total / n_b))) / 2 AS entropy"),
        )
    )
    expected_index = "together_a * together_b / (total * (total - 1D))"
    return observed.join(_compute_expected_mutual_info(counts), "pair").selectExpr(
        "pair",
        "total AS n_common",
        f"if(equal, 1D, (together - {expected_index}) / ((together_a + together_b) / 2 - {expected_index})) AS adjusted_rand",
        "if(equal, 1D, coalesce(try_divide(information - expected, entropy - expected), 1D)) AS adjusted_mutual_info",
    )


def _compute_expected_mutual_info(counts: DataFrame) -> DataFrame:
    """Compute each pair's ``expected`` mutual information under random labels with the same cluster sizes.

    Clusters are grouped by size. N customers yield fewer than sqrt(2N) distinct sizes,
    which bounds the list of sizes collected for side ``b``.
    """

    def count_clusters_by_size(side: str) -> DataFrame:
        return count_duplicates(
            counts.groupBy("pair", side).agg(expr("sum(n) AS size")), ["pair", "size"]
        )

    @arrow_udf("double")
    def sum_expected_mi_terms(sizes_a: pa.Array, histograms_b: pa.Array) -> pa.Array:
        sums = []
        for size_a, histogram in zip(sizes_a.to_pylist(), histograms_b.to_pylist()):
            total = sum(entry["size"] * entry["weight"] for entry in histogram)
            sums.append(
                sum(
                    entry["weight"]
                    * _compute_expected_mi_term(size_a, entry["size"], total)
                    for entry in histogram
                )
            )
        return pa.array(sums, pa.float64())

    size_histograms = (
        count_clusters_by_size("b")
        .groupBy("pair")
        .agg(expr("collect_list(struct(size, weight)) AS others"))
    )
    terms = (
        count_clusters_by_size("a")
        .join(size_histograms, "pair")
        .withColumn("term", sum_expected_mi_terms("size", "others"))
    )
    return terms.groupBy("pair").agg(expr("sum(weight * term) AS expected"))


def _compute_expected_mi_term(n_a: int, n_b: int, total: int) -> float:
    """Compute one cell's expected mutual information, truncating hypergeometric tails below double precision."""
    mean = n_a * n_b / total
    half_width = int(10 * (mean * (1 - n_a / total) * (1 - n_b / total)) ** 0.5) + 40
    overlap = np.arange(
        max(0, n_a + n_b - total, int(mean) - half_width),
        min(n_a, n_b, int(mean) + half_width) + 1,
        dtype=float,
    )
    previous = overlap[:-1]
    pmf_ratios = (
        (n_a - previous)
        * (n_b - previous)
        / ((previous + 1) * (total - n_a - n_b + previous + 1))
    )
    log_weights = np.cumsum(np.log(np.append(1.0, pmf_ratios)))
    weights = np.exp(log_weights - log_weights.max())
    return float(
        weights
        @ (overlap * np.log(np.maximum(overlap, 1) / mean))
        / weights.sum()
        / total
    )


def transitions(labels: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Count customers by ``from_cluster`` and ``to_cluster``; null means the customer is absent from that run.

    ``pct_of_from`` is the count as a percentage of the source cluster. ``from_share`` and ``to_share`` are
    the sizes of the two clusters as fractions of their respective runs.
    """
    label_pairs = labels.select(source_col, target_col).toDF(
        "from_cluster", "to_cluster"
    )
    counts = materialise(count_duplicates(label_pairs, label_pairs.columns))
    run_totals = counts.selectExpr(
        *(
            f"sum(nvl2({side}_cluster, weight, 0)) AS `{side}`"
            for side in ("from", "to")
        )
    ).first()

    def cluster_size_expr(side: str) -> str:
        return f"sum(weight) OVER (PARTITION BY {side}_cluster)"

    def cluster_share_expr(side: str) -> str:
        return f"nvl2({side}_cluster, try_divide({cluster_size_expr(side)}, {run_totals[side] or 0}L), NULL) AS {side}_share"

    return counts.selectExpr(
        "from_cluster",
        "to_cluster",
        "weight AS n_customers",
        f"{percent('weight', cluster_size_expr('from'))} AS pct_of_from",
        cluster_share_expr("from"),
        cluster_share_expr("to"),
    )


def classification_report(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute precision, recall, F1 and support per cluster, plus 'accuracy', 'macro avg' and 'weighted avg' rows.

    Metrics with a zero denominator are reported as 0.
    """
    actual_fields = f"string({label_col}), weight, 0L, if({label_col} = {prediction_col}, weight, 0L)"
    predicted_fields = f"string({prediction_col}), 0L, weight, 0L"
    score_cols = ("precision_score", "recall_score", "f1_score")
    per_cluster = materialise(
        count_duplicates(predictions, [label_col, prediction_col])
        .selectExpr(
            f"stack(2, {actual_fields}, {predicted_fields}) AS (label, support, predicted, hits)"
        )
        .groupBy("label")
        .agg(
            *(
                expr(f"sum({name}) AS {name}")
                for name in ("support", "predicted", "hits")
            )
        )
    ).selectExpr(
        "label",
        "coalesce(try_divide(hits, predicted), 0D) AS precision_score",
        "coalesce(try_divide(hits, support), 0D) AS recall_score",
        "2 * hits / (predicted + support) AS f1_score",
        "support",
        "hits",
    )
    summary_exprs = {
        "accuracy": ["sum(hits) / sum(support)"] * len(score_cols),
        "macro avg": [f"avg({score})" for score in score_cols],
        "weighted avg": [
            f"sum({score} * support) / sum(support)" for score in score_cols
        ],
    }
    summary_rows = (
        f"struct({to_sql_literal(label)}, {', '.join(f'coalesce({sql}, 0D)' for sql in metric_exprs)}, coalesce(sum(support), 0))"
        for label, metric_exprs in summary_exprs.items()
    )
    return per_cluster.drop("hits").union(
        per_cluster.coalesce(1).selectExpr(f"inline(array({', '.join(summary_rows)}))")
    )
