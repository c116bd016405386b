"""Evaluate saved runs: score them in a shared feature space, check quality targets and transfer cluster names."""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame

from cohortwise.columns import CUSTOMER_ID
from cohortwise.functions.sql import is_in
from cohortwise.operators.agreement import match_clusters
from cohortwise.operators.exact_silhouette import exact_silhouettes
from cohortwise.operators.quality import (
    QualityMetrics,
    QualityTargets,
    score_labellings,
    check_size_balance,
)
from cohortwise.operators.recipes import Recipe
from cohortwise.operators.rows import drop_noise
from cohortwise.operators.silhouette import make_column_labeller
from cohortwise.runtime import (
    collect_bounded,
    run_concurrently,
    create_local_dataframe,
    spread,
    stage,
)
from cohortwise.sources.output import OutputFolder

_SCHEMA = """
    run_name string, n_customers bigint, n_clusters int,
    silhouette double, calinski_harabasz double, davies_bouldin double
"""


def score_runs(
    export: DataFrame,
    assignments: DataFrame,
    recipe: Recipe,
    output: OutputFolder,
    max_exact_rows: int = 15_000,
) -> DataFrame:
    """Score each ``run_name`` over its exported, non-noise customers, and write the metrics as JSON.

    The silhouette is exact for runs of up to ``max_exact_rows`` customers and estimated for larger ones.
    """
    spark, dims = export.sparkSession, recipe.dims
    joined = recipe.apply(export).join(drop_noise(assignments), CUSTOMER_ID)
    members, labels = run_concurrently(
        spark,
        lambda: stage(
            joined.selectExpr(
                "run_name AS labelling", CUSTOMER_ID, "cluster", "1L AS weight", *dims
            )
        ),
        lambda: collect_bounded(
            assignments.select("run_name", "cluster").distinct(), "clusters"
        ),
    )
    scores = dict.fromkeys(sorted(labels["run_name"].to_pylist()), QualityMetrics())
    scores |= score_labellings(
        spread(members.drop(CUSTOMER_ID)),
        dims,
        make_column_labeller(dims),
        labels.num_rows,
    )

    if small_runs := [
        run
        for run, score in scores.items()
        if score.n_clusters > 1 and score.n_customers <= max_exact_rows
    ]:
        exact_scores = exact_silhouettes(
            members.filter(is_in("labelling", small_runs)),
            dims,
            [CUSTOMER_ID],
            by="labelling",
        )
        for run, mean in (
            exact_scores.groupBy("labelling").avg("silhouette_score").collect()
        ):
            scores[run] = replace(scores[run], silhouette=mean)

    output.write_json(
        "metrics.json", {run: asdict(score) for run, score in scores.items()}
    )
    return create_local_dataframe(
        spark,
        [{"run_name": run, **asdict(score)} for run, score in scores.items()],
        _SCHEMA,
    )


def check_runs(
    export: DataFrame,
    assignments: DataFrame,
    recipe: Recipe,
    output: OutputFolder,
    targets: QualityTargets = QualityTargets(),
) -> DataFrame:
    """Check each ``run_name`` against the quality targets, and write its metrics, targets and results as JSON.

    Cluster count and balance use all of a run's assignments; the silhouette comes from :func:`score_runs`.
    A missed target is reported but does not raise an error.
    """
    balance_stats, silhouettes = run_concurrently(
        export.sparkSession,
        lambda: collect_bounded(check_size_balance(assignments, "run_name"), "runs")
        .sort_by("run_name")
        .to_pylist(),
        lambda: dict(
            score_runs(export, assignments, recipe, output)
            .select("run_name", "silhouette")
            .collect()
        ),
    )
    rows, reports = [], {}
    for run in balance_stats:
        name, largest_share = (
            run["run_name"],
            run["largest_size"] and run["largest_size"] / run["n_customers"],
        )
        reports[name] = targets.checks(
            run["n_clusters"], silhouettes[name], largest_share
        )
        passed = [check["met"] for check in reports[name].values()]
        rows.append(
            (
                name,
                run["n_customers"],
                run["n_clusters"],
                largest_share,
                silhouettes[name],
                *passed,
                all(passed),
            )
        )
    output.write_json("acceptance.json", reports)
    schema = """run_name string, n_customers bigint, n_clusters int, largest_share double, silhouette double,
        count_ok boolean, silhouette_ok boolean, balance_ok boolean, meets_targets boolean"""
    return create_local_dataframe(export.sparkSession, rows, schema)


def transfer_cluster_names(
    assignments: DataFrame, base_run: str, names: DataFrame, output: OutputFolder
) -> DataFrame:
    """Copy the ``names`` of ``base_run`` to the matching clusters of all other runs, and write them as a new table.

    Cluster IDs are not stable across runs, so clusters are matched by customer overlap; see :func:`match_clusters`.
    """
    labels = names.selectExpr(
        "cluster AS base_cluster", "true AS is_match", "cluster_label"
    )
    matches = match_clusters(assignments, CUSTOMER_ID, "run_name", base_run)
    labelled_matches = stage(
        matches.join(labels, ["base_cluster", "is_match"], "left").select(
            *matches.columns, "cluster_label"
        )
    )
    transferred_names = labelled_matches.filter("cluster_label IS NOT NULL").select(
        "run_name", "cluster", "cluster_label"
    )
    output.write_parquet("cluster_names.parquet", transferred_names)
    return labelled_matches
