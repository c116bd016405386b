"""Reports on a saved run: cluster profiles and comparisons with the legacy segments."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortwise.columns import (
    CUSTOMER_ID,
    FEATURES,
    MONETARY_FEATURES,
    PREMIUM_SEGMENTS,
    PRODUCT_COUNT_COLUMN,
    SEGMENT_COLUMN,
    CLTV_COLUMN,
)
from cohortwise.operators import comparison, distributions, profiles
from cohortwise.operators.rows import cap_at_quantile, clip_range
from cohortwise.operators.sampling import sample_exact
from cohortwise.runtime import checkpoint, run_concurrently, materialise, stage
from cohortwise.sources.output import OutputFolder, to_single_sorted_partition
from cohortwise.sources.runs import SavedRun

# Box plots clip monetary features to this range so that outliers do not dominate the scale.
MONEY_RANGE = (-50_000.0, 200_000.0)

# Default clusters for the radar chart.
RADAR_CLUSTERS = (3, 8, 4, 0, 2)

CHARTED_FEATURES = FEATURES[:5]


def materialise_report_members(members: DataFrame) -> DataFrame:
    """Materialise the member columns that reports scan repeatedly, to avoid recomputing the join."""
    return stage(members.select(CUSTOMER_ID, "cluster", SEGMENT_COLUMN, *FEATURES))


def describe_clusters(
    export: DataFrame,
    run: SavedRun,
    output: OutputFolder,
    radar_clusters: Sequence[int] = RADAR_CLUSTERS,
) -> DataFrame:
    """Write the tables that describe a run's clusters, and return the cluster ranking."""
    members = materialise_report_members(run.members(export))
    means = materialise(profiles.cluster_means(members, CHARTED_FEATURES))
    ranking = profiles.rank_clusters(means)
    _write_tables(
        output,
        {
            "box_stats": lambda: compute_box_plots(members),
            "normalised_profiles": lambda: build_chart_profiles(means, radar_clusters),
            "segment_composition": lambda: crosstab(members, output),
            "feature_correlations": lambda: distributions.feature_correlations(
                members, FEATURES
            ),
            "cluster_ranking": lambda: ranking,
        },
    )
    return ranking


def compare_segments(
    export: DataFrame, run: SavedRun, output: OutputFolder
) -> DataFrame:
    """Write the tables that compare a run's clusters with the legacy segments, and return the alignment summary."""
    members = materialise_report_members(run.members(export))
    counts = comparison.count_by_segment(members)
    tiers = comparison.select_value_tiers(counts)
    alignment = comparison.summarise_alignment(counts, tiers)
    _write_tables(
        output,
        {
            "density_curves": lambda: premium_density_curves(members, tiers),
            "scatter_sample": lambda: scatter_sample(members),
            "group_homogeneity": lambda: comparison.group_homogeneity(
                members, FEATURES
            ),
            "migration_matrix": lambda: comparison.migration_matrix(counts),
            "tier_penetration": lambda: comparison.tier_penetration(counts, tiers),
            "tier_composition": lambda: comparison.tier_composition(counts, tiers),
            "major_flows": lambda: comparison.major_flows(counts),
            "alignment": lambda: alignment,
        },
    )
    return alignment


def profile_runs(
    export: DataFrame, assignments: DataFrame, output: OutputFolder
) -> DataFrame:
    """Profile every run's clusters, and write them as CSV partitioned by ``run_name``, largest cluster first."""
    labels_agg = expr("collect_list(struct(run_name, cluster)) AS one_per_run")
    labels = assignments.repartition(CUSTOMER_ID).groupBy(CUSTOMER_ID).agg(labels_agg)
    members = stage(export.drop("client_name").join(labels, CUSTOMER_ID)).selectExpr(
        "*", "inline(one_per_run)"
    )
    run_profiles = materialise(profiles.cluster_profiles(members, by=["run_name"]))
    output.write_csv(
        "profiles.csv",
        to_single_sorted_partition(run_profiles, "run_name", "-share", "cluster"),
        partition_by="run_name",
    )
    return run_profiles


def compute_box_plots(members: DataFrame) -> DataFrame:
    """Return box plot statistics per cluster and feature, with monetary features clipped to ``MONEY_RANGE``."""
    return distributions.box_stats(
        clip_range(members, MONETARY_FEATURES, *MONEY_RANGE), FEATURES
    )


def build_chart_profiles(
    means: DataFrame, radar_clusters: Sequence[int] = RADAR_CLUSTERS
) -> DataFrame:
    """Normalise the key metrics for the heatmap of all clusters and the radar chart of ``radar_clusters``."""
    metrics = {name: f"mean_{name}" for name in CHARTED_FEATURES} | {
        "product_index": "product_index"
    }
    radar_metrics = {
        name: source_col
        for name, source_col in metrics.items()
        if name != PRODUCT_COUNT_COLUMN
    }
    heatmap = profiles.normalise_profiles(means, metrics).selectExpr(
        "'heatmap' AS chart", "*"
    )
    return heatmap.union(
        profiles.normalise_profiles(means, radar_metrics, radar_clusters).selectExpr(
            "'radar' AS chart", "*"
        )
    )


def crosstab(members: DataFrame, output: OutputFolder) -> DataFrame:
    """Write counts by cluster and segment in wide format, and return them in long format with percentages."""
    return write_crosstab(
        comparison.count_by_segment(members.select("cluster", SEGMENT_COLUMN)), output
    )


def write_crosstab(counts: DataFrame, output: OutputFolder) -> DataFrame:
    """Like :func:`crosstab`, but for pre-aggregated counts."""
    composition = materialise(comparison.compute_cluster_composition(counts))
    lines = to_single_sorted_partition(
        comparison.format_crosstab_csv(composition), "cluster"
    )
    output.write_csv_lines("segment_crosstab.csv", lines.select("line"))
    return composition


def scatter_sample(members: DataFrame, size: int = 10_000, seed: int = 42) -> DataFrame:
    """Sample members for a scatter plot of CLTV against premium, both capped at the sample's 99th percentile."""
    column_aliases = {CLTV_COLUMN: "cltv_capped", "current_year_fap": "fap_capped"}
    sample = sample_exact(
        members.select(CUSTOMER_ID, "cluster", SEGMENT_COLUMN, *column_aliases),
        size,
        [CUSTOMER_ID],
        seed,
    )
    return cap_at_quantile(
        checkpoint(sample), list(column_aliases), 0.99
    ).withColumnsRenamed(column_aliases)


def premium_density_curves(
    members: DataFrame, tiers: comparison.ValueTiers
) -> DataFrame:
    """Return feature densities for premium segments and high-value clusters, with values capped at the 95th percentile."""
    grouped = comparison.explode_to_groups(
        cap_at_quantile(members, FEATURES, 0.95), PREMIUM_SEGMENTS, tiers.high
    )
    return distributions.density_curves(grouped, FEATURES, ["group_type", "group_name"])


def _write_tables(
    output: OutputFolder, builders: Mapping[str, Callable[[], DataFrame]]
) -> None:
    """Compute small report tables concurrently and write each as one CSV file, sorted by its leading columns."""

    def write_table(name: str) -> None:
        df = builders[name]()
        output.write_csv(f"{name}.csv", to_single_sorted_partition(df, *df.columns[:4]))

    run_concurrently(output.spark, *(partial(write_table, name) for name in builders))
