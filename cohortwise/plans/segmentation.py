"""The main job: cluster an export and write its metrics, profiles, explanation and model."""

import logging
import warnings
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cohortwise.columns import CUSTOMER_ID, PRODUCT_COUNT_COLUMN, SEGMENT_COLUMN
from cohortwise.operators.comparison import largest_share, count_by_segment
from cohortwise.operators.dendrogram import ward_dendrogram
from cohortwise.operators.profiles import cluster_profiles
from cohortwise.operators.quality import QualityTargets, sampled_silhouette
from cohortwise.operators.recipes import ContinuousRecipe, fit_continuous_recipe
from cohortwise.operators.rows import (
    apply_filters,
    downcast_floats,
    exclude_flagged,
    take_first_rows,
    resolve_columns,
    with_generated_id,
)
from cohortwise.operators.scoring import Model
from cohortwise.plans.clustering import ClusterFitter, Clustering, fit_recipe
from cohortwise.plans.explanation import train_surrogate
from cohortwise.plans.reports import write_crosstab
from cohortwise.runtime import run_concurrently, stage
from cohortwise.settings import Settings
from cohortwise.sources import runs
from cohortwise.sources.models import save_model
from cohortwise.sources.output import OutputFolder, to_single_sorted_partition
from cohortwise.sources.tables import read_export

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Segmentation:
    """A segmentation result: the materialised ``members``, their key columns, the model and the effective settings."""

    members: DataFrame
    keys: Sequence[str]
    model: Model
    clustering: Clustering
    settings: Settings

    @property
    def assignments(self) -> DataFrame:
        """Each member's key columns and ``cluster``."""
        return self.members.select(*self.keys, "cluster")


def run_segmentation(
    spark: SparkSession, input_path: str, output_path: str, settings: Settings
) -> Segmentation:
    """Cluster a Parquet or CSV export and write all results, overwriting any previous run in the folder."""
    segmentation = segment(read_export(spark, input_path), settings)
    write_run(segmentation, OutputFolder(spark, output_path))
    return segmentation


def run_portfolios(
    export: DataFrame,
    output: OutputFolder,
    settings_files: Mapping[str, str | Path],
    **overrides: object,
) -> list[str]:
    """Run the main job for each portfolio with its own settings file, writing to a folder named after the portfolio.

    Returns the portfolios that were run. Portfolios with no customers are skipped with a warning.
    """

    def run_portfolio(portfolio: str) -> bool:
        settings = Settings.from_file(settings_files[portfolio], **overrides)
        settings = replace(
            settings, filters=(f"customer_portfolio={portfolio}", *settings.filters)
        )
        if select_rows(export, settings)[0].isEmpty():
            warnings.warn(f"The portfolio {portfolio!r} has no customers", stacklevel=1)
            return False
        write_run(segment(export, settings), output / portfolio)
        return True

    results = run_concurrently(
        export.sparkSession,
        *(partial(run_portfolio, portfolio) for portfolio in settings_files),
    )
    return [portfolio for portfolio, was_run in zip(settings_files, results) if was_run]


def select_rows(customers: DataFrame, settings: Settings) -> tuple[DataFrame, Settings]:
    """Apply the configured casts, row limit and filters, and restrict the configured columns to those in the schema.

    If neither the configured ID column nor ``customer_id`` exists, IDs are generated from 0 in read order.
    """
    if not resolve_columns(customers, [settings.id_col], settings.strict):
        settings = replace(settings, id_col=CUSTOMER_ID)
        if CUSTOMER_ID not in customers.columns:
            customers = with_generated_id(customers, CUSTOMER_ID)
    if settings.cast_float32:
        customers = downcast_floats(customers)
    if settings.rows_limit:
        customers = stage(
            take_first_rows(customers, settings.rows_limit, [settings.id_col]).drop(
                "row_no"
            )
        )
    customers = apply_filters(customers, settings.filters, settings.strict)
    if settings.exclude_inspection_only:
        customers = exclude_flagged(customers)
    feature_cols = resolve_columns(customers, settings.features, settings.strict)
    if not feature_cols:
        raise ValueError(f"The table has none of the features {settings.features}")
    explanatory_cols = resolve_columns(customers, settings.explanatory, settings.strict)
    return customers, replace(
        settings, features=feature_cols, explanatory=explanatory_cols
    )


def segment(
    customers: DataFrame, settings: Settings, extra_keys: Sequence[str] = ()
) -> Segmentation:
    """Cluster a materialised table. ``extra_keys`` form a composite key with the ID column if IDs are not unique."""
    df, settings = select_rows(customers, settings)
    keys = [*extra_keys, settings.id_col]
    report_cols = [
        name for name in (PRODUCT_COUNT_COLUMN, SEGMENT_COLUMN) if name in df.columns
    ]
    df = df.select(
        *dict.fromkeys([*keys, *settings.features, *settings.explanatory, *report_cols])
    )
    recipe = fit_recipe(df, settings)
    clustering = ClusterFitter(df, keys, recipe, settings).fit(settings.algorithm)
    members = stage(clustering.label(recipe.apply(df)).select(*df.columns, "cluster"))
    if sample_size := settings.silhouette_sample_size:
        sample_metrics = sampled_silhouette(
            recipe.apply(members), recipe.dims, keys, sample_size, settings.random_state
        ).first()
        clustering = replace(
            clustering,
            quality=replace(clustering.quality, silhouette=sample_metrics.silhouette),
        )
    return Segmentation(
        members,
        keys,
        Model(recipe, clustering.centres, clustering.rule),
        clustering,
        settings,
    )


def write_dendrogram(
    customers: DataFrame, output: OutputFolder, settings: Settings
) -> DataFrame:
    """Write and return the full Ward dendrogram of the selected customers, using the configured recipe."""
    df, settings = select_rows(customers, settings)
    recipe = fit_recipe(df, settings)
    return output.write_parquet(
        "merges.parquet",
        ward_dendrogram(recipe.apply(df), recipe.dims, settings.id_col),
    )


def write_run(
    segmentation: Segmentation,
    output: OutputFolder,
    *extra_writers: Callable[[], object],
) -> None:
    """Write a run's results and call ``extra_writers`` concurrently. Mark the run finished only after all succeed."""
    members = segmentation.members
    settings = segmentation.settings
    clustering = segmentation.clustering

    def write_profiles() -> None:
        profiles = cluster_profiles(
            members, settings.features, settings.explanatory, settings.categories
        )
        output.write_csv(
            "profiles.csv", to_single_sorted_partition(profiles, "-share", "cluster")
        )

    def write_counts() -> float | None:
        """Write counts by cluster and legacy segment, and return the share of the largest cluster."""
        segment_expr = (
            SEGMENT_COLUMN
            if SEGMENT_COLUMN in members.columns
            else f"NULL AS {SEGMENT_COLUMN}"
        )
        counts = count_by_segment(members.selectExpr("cluster", segment_expr))
        output.write_csv(
            "segment_composition.csv",
            to_single_sorted_partition(
                write_crosstab(counts, output), "cluster", SEGMENT_COLUMN
            ),
        )
        return largest_share(counts)

    runs.mark_started(output)
    share, *_ = run_concurrently(
        output.spark,
        write_counts,
        lambda: output.write_json(
            "explanation.json", _explanation(segmentation, output)
        ),
        lambda: output.write_csv(runs.ASSIGNMENTS_FILE, segmentation.assignments),
        lambda: save_model(output, segmentation.model),
        write_profiles,
        *extra_writers,
    )
    search_results = [
        {"k": c.trial.k, **asdict(c.quality), "composite": c.quality.composite}
        for c in clustering.search
    ]
    output.write_json("metrics.json", asdict(clustering.quality))
    output.write_json("k_search.json", search_results)
    output.write_text("report.md", _report(segmentation, share))
    runs.mark_finished(
        output, segmentation.assignments.schema, settings.id_col, asdict(settings)
    )


def _explanation(segmentation: Segmentation, output: OutputFolder) -> dict:
    """Explain the clusters using unwhitened features. Errors are non-fatal because the clusters are still useful."""
    settings = segmentation.settings
    recipe = segmentation.model.recipe
    if settings.disable_explanation:
        return {}
    try:
        if isinstance(recipe, ContinuousRecipe):
            recipe = replace(recipe, projection=None)
        else:
            recipe = fit_continuous_recipe(
                segmentation.members, settings.features, settings.log1p, settings.scaler
            )
        surrogate = train_surrogate(
            segmentation.members, segmentation.keys, recipe, settings
        )
        return surrogate.document(output, attributions=not settings.disable_shap)
    except Exception as error:
        _log.exception("The explanation failed; the run goes on without it")
        return {"error": f"{type(error).__name__}: {error}"}


def _report(segmentation: Segmentation, share: float | None) -> str:
    settings = segmentation.settings
    quality = segmentation.clustering.quality
    checks = QualityTargets().checks(quality.n_clusters, quality.silhouette, share)
    sections = {
        "Customers": {
            "Filters": settings.filters or "none",
            "Inspection-only customers": (
                "excluded" if settings.exclude_inspection_only else "included"
            ),
            "Customers in clusters": quality.n_customers,
        },
        "Result": {
            "Algorithm used": segmentation.clustering.algorithm,
            "Clusters": quality.n_clusters,
            "Silhouette (higher is better)": quality.silhouette,
            "Calinski-Harabasz (higher is better)": quality.calinski_harabasz,
            "Davies-Bouldin (lower is better)": quality.davies_bouldin,
        },
        "Checks": {
            name: f"{check['figure']} (target {check['target']}): {'met' if check['met'] else 'missed'}"
            for name, check in checks.items()
        },
        "Settings": asdict(settings),
    }
    lines = ["# Segmentation run"]
    for title, entries in sections.items():
        lines += ["", f"## {title}", ""]
        lines += [
            f"- {name}: {', '.join(value) if isinstance(value, tuple) else value}"
            for name, value in entries.items()
        ]
    return "\n".join(lines) + "\n"
